-- STANDALONE
SELECT *, row_number() OVER (PARTITION BY batch_id, AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
                             ORDER BY inserted_at DESC, _id DESC) > 1 AS superseded
FROM report_docs WHERE batch_id IS NOT NULL
