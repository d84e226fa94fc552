SELECT file_path, line_no, IsClick FROM derived
