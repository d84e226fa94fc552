SELECT file_path, line_no, seen_show, seen_click FROM flagged
