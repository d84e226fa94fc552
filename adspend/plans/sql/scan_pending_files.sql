-- STANDALONE
SELECT file_path, line_no, value FROM adlog_lines WHERE NOT suffix(file_path, '.done')
