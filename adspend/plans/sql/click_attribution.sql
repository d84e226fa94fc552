, stripped AS (
    SELECT *, regexp_replace(RequestDate, '[- :T]', '', 'g') AS digits FROM derived WHERE IsShow = 1 OR IsClick = 1
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]{14}') THEN try_strptime(digits, '%Y%m%d%H%M%S') END AS at
    FROM stripped
)
SELECT c.file_path, c.line_no, c.AdvertisersID, c.ADOrderID, c.ADCreativeID, c.Uuid,
       strftime(max(i.at), '%Y%m%d%H%M%S') AS impression_time, date_diff('second', max(i.at), c.at) AS seconds
FROM timed c LEFT JOIN timed i
  ON i.IsShow = 1 AND i.at <= c.at AND i.AdvertisersID = c.AdvertisersID AND i.ADOrderID = c.ADOrderID
 AND i.ADCreativeID = c.ADCreativeID AND i.Uuid = c.Uuid
WHERE c.IsClick = 1
GROUP BY c.file_path, c.line_no, c.AdvertisersID, c.ADOrderID, c.ADCreativeID, c.Uuid, c.at
