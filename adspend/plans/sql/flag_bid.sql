SELECT file_path, line_no, IsTakeBid FROM derived
