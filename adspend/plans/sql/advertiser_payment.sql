SELECT file_path, line_no, Payment FROM derived
