SELECT file_path, line_no,
       'ASS' || AdvertisersID || ADOrderID || ADCreativeID || Uuid AS show_key,
       'ASSClick' || AdvertisersID || ADOrderID || ADCreativeID || Uuid AS click_key
FROM derived
