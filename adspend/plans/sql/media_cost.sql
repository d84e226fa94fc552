SELECT file_path, line_no, cost FROM derived
