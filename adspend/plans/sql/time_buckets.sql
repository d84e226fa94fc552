SELECT file_path, line_no, RequestDate, ReqDate, ReqHour, '202404010000' AS batch_label FROM derived
