-- STANDALONE
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, AdvertisersID, ADOrderID, ADCreativeID, Uuid
                                 ORDER BY batch_id, seen_at, row_key) AS rn
    FROM seen_audiences
)
SELECT kind, AdvertisersID, ADOrderID, ADCreativeID, Uuid, batch_id, seen_at, row_key FROM ranked WHERE rn = 1
