SELECT file_path, line_no, AdvertisersID, WinPrice, cost, Payment FROM derived WHERE billable AND price < 0
