, reg AS (
    SELECT AdvertisersID, ADOrderID, ADCreativeID, Uuid,
           bool_or(kind = 'show') AS seen_show, bool_or(kind = 'click') AS seen_click
    FROM seen_audiences GROUP BY AdvertisersID, ADOrderID, ADCreativeID, Uuid
), flagged AS (
    SELECT f.*, coalesce(r.seen_show, false) AS seen_show, coalesce(r.seen_click, false) AS seen_click
    FROM first_seen f LEFT JOIN reg r
      ON f.AdvertisersID = r.AdvertisersID AND f.ADOrderID = r.ADOrderID
     AND f.ADCreativeID = r.ADCreativeID AND f.Uuid = r.Uuid
)
