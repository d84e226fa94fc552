SELECT file_path, line_no, IsShow FROM derived
