SELECT file_path, line_no, AdvertisersID, ADOrderID, ADCreativeID, WinPrice FROM derived WHERE billable
