-- STANDALONE
SELECT value, count(*)::BIGINT AS copies, count(DISTINCT file_path)::BIGINT AS files
FROM adlog_lines WHERE value <> ''
GROUP BY value HAVING count(*) >= 2
