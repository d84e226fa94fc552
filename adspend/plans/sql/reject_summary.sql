SELECT file_path, reason, count(*)::BIGINT AS records
FROM classified WHERE reason IS NOT NULL
GROUP BY file_path, reason
