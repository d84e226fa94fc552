-- STANDALONE
WITH firsts AS (
    SELECT kind, AdvertisersID, ADOrderID, ADCreativeID, Uuid, min(batch_id) AS batch_id
    FROM seen_audiences GROUP BY ALL
), per_batch AS (
    SELECT batch_id, count(*) FILTER (WHERE kind = 'show') AS new_show,
           count(*) FILTER (WHERE kind = 'click') AS new_click
    FROM firsts GROUP BY batch_id
)
SELECT r.batch_id, count(*)::BIGINT AS rows, coalesce(any_value(p.new_show), 0)::BIGINT AS new_show,
       coalesce(any_value(p.new_click), 0)::BIGINT AS new_click
FROM seen_audiences r LEFT JOIN per_batch p USING (batch_id)
GROUP BY r.batch_id
