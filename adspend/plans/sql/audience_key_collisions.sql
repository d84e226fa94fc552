, candidates AS (
    SELECT DISTINCT kind, AdvertisersID, ADOrderID, ADCreativeID, Uuid FROM (
        SELECT kind, AdvertisersID, ADOrderID, ADCreativeID, Uuid FROM seen_audiences
        UNION ALL SELECT 'show', AdvertisersID, ADOrderID, ADCreativeID, Uuid FROM derived
        UNION ALL SELECT 'click', AdvertisersID, ADOrderID, ADCreativeID, Uuid FROM derived)
)
SELECT 'ASS' || CASE WHEN kind = 'click' THEN 'Click' ELSE '' END || AdvertisersID || ADOrderID || ADCreativeID || Uuid AS row_key,
       min(kind) AS kind, count(*)::BIGINT AS keys
FROM candidates GROUP BY 1 HAVING count(*) >= 2
