SELECT file_path, line_no, value, reason FROM classified WHERE reason IS NOT NULL
