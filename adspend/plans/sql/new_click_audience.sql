SELECT file_path, line_no, (CASE WHEN first_any = 1 AND NOT seen_click THEN 1 ELSE 0 END)::INTEGER AS NewclickAudience FROM flagged
