, snap AS (
    SELECT snapshot_id, body,
           coalesce(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS is_object
    FROM margin_docs WHERE status = 200 AND body IS NOT NULL
    ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
), margins AS (
    SELECT snapshot_id, k AS AdvertisersID, json_extract(TRY_CAST(body AS JSON), '$."' || k || '"')::DOUBLE AS margin
    FROM (SELECT snapshot_id, body, unnest(json_keys(TRY_CAST(body AS JSON))) AS k FROM snap WHERE is_object)
), priced AS (
    SELECT d.*, m.margin,
           CASE WHEN NOT billable THEN 0.0 WHEN price <= 0 THEN 0.0
                WHEN d.AdvertisersID = '' THEN price / 1000
                WHEN NOT (SELECT is_object FROM snap) THEN price / 1000
                WHEN m.margin IS NOT NULL THEN CASE WHEN 1 - m.margin = 0 THEN NULL ELSE (price / 1000) / (1 - m.margin) END
                ELSE CASE WHEN 1 - price / 1000 = 0 THEN NULL ELSE (price / 1000) / (1 - price / 1000) END
           END::DOUBLE AS margin_payment,
           CASE WHEN NOT billable THEN 0.0 WHEN price <= 0 THEN 0.0
                WHEN d.AdvertisersID = '' THEN price / 1000
                WHEN NOT (SELECT is_object FROM snap) THEN price / 1000
                WHEN m.margin IS NOT NULL THEN CASE WHEN 1 - m.margin = 0 THEN NULL ELSE (price / 1000) / (1 - m.margin) END
                ELSE price / 1000
           END::DOUBLE AS zero_fallback_payment
    FROM first_seen d LEFT JOIN margins m ON d.AdvertisersID = m.AdvertisersID
)
