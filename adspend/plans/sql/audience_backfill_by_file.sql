, firsts AS (
    SELECT k.kind, d.AdvertisersID, d.ADOrderID, d.ADCreativeID, d.Uuid, min(d.file_path) AS file_path
    FROM derived d CROSS JOIN (VALUES ('show'), ('click')) k(kind)
    GROUP BY ALL
), new AS (
    SELECT f.* FROM firsts f ANTI JOIN seen_audiences s
      ON f.kind = s.kind AND f.AdvertisersID = s.AdvertisersID AND f.ADOrderID = s.ADOrderID
     AND f.ADCreativeID = s.ADCreativeID AND f.Uuid = s.Uuid
)
SELECT files.file_path,
       (SELECT count(*) FROM new WHERE new.file_path = files.file_path AND kind = 'show')::BIGINT AS new_show,
       (SELECT count(*) FROM new WHERE new.file_path = files.file_path AND kind = 'click')::BIGINT AS new_click
FROM (SELECT DISTINCT file_path FROM derived) files
