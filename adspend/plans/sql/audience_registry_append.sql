, cand AS (
    SELECT DISTINCT k.kind, d.AdvertisersID, d.ADOrderID, d.ADCreativeID, d.Uuid
    FROM derived d CROSS JOIN (VALUES ('show'), ('click')) k(kind)
)
SELECT c.kind, c.AdvertisersID, c.ADOrderID, c.ADCreativeID, c.Uuid,
       ((SELECT max(batch_id) FROM seen_audiences) + 1)::BIGINT AS batch_id
FROM cand c ANTI JOIN seen_audiences s
  ON c.kind = s.kind AND c.AdvertisersID = s.AdvertisersID AND c.ADOrderID = s.ADOrderID
 AND c.ADCreativeID = s.ADCreativeID AND c.Uuid = s.Uuid
