SELECT file_path, line_no, IndependentAudience FROM derived
