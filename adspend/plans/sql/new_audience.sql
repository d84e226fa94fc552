SELECT file_path, line_no, (CASE WHEN first_any = 1 AND NOT seen_show THEN 1 ELSE 0 END)::INTEGER AS NewAudience FROM flagged
