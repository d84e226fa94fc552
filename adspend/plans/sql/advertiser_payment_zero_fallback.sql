SELECT file_path, line_no, zero_fallback_payment AS Payment FROM priced
