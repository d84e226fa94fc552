SELECT file_path, line_no, margin_payment AS Payment FROM priced
