SELECT file_path, line_no, IsSuccessBid FROM derived
