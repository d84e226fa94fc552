, batch AS (
    SELECT * FROM derived WHERE NOT suffix(file_path, '.done')
), reg AS (
    SELECT AdvertisersID, ADOrderID, ADCreativeID, Uuid,
           bool_or(kind = 'show') AS seen_show, bool_or(kind = 'click') AS seen_click
    FROM seen_audiences GROUP BY AdvertisersID, ADOrderID, ADCreativeID, Uuid
), ranked AS (
    SELECT b.*, row_number() OVER (
               PARTITION BY b.AdvertisersID, b.ADOrderID, b.ADCreativeID, b.Uuid
               ORDER BY ReqDate ASC NULLS LAST, ReqHour ASC NULLS LAST, RequestDate, SessionID,
                        file_path, line_no) = 1 AS is_first,
           coalesce(r.seen_show, false) AS seen_show, coalesce(r.seen_click, false) AS seen_click
    FROM batch b LEFT JOIN reg r
      ON b.AdvertisersID = r.AdvertisersID AND b.ADOrderID = r.ADOrderID
     AND b.ADCreativeID = r.ADCreativeID AND b.Uuid = r.Uuid
)
SELECT file_path, AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour,
       sum(IsShow)::BIGINT AS IsShowSum,
       sum(IsClick)::BIGINT AS IsClickSum,
       sum(IsTakeBid)::BIGINT AS IsTakeBidSum,
       sum(IsSuccessBid)::BIGINT AS IsSuccessBidSum,
       sum(Payment::DOUBLE) AS PaymentSum,
       sum(cost::DOUBLE) AS costSum,
       sum(IndependentAudience)::BIGINT AS IndependentAudienceSum,
       sum(IndependentAudienceclickAudience)::BIGINT AS IndependentAudienceclickAudienceSum,
       sum(CASE WHEN is_first AND NOT seen_show THEN 1 ELSE 0 END)::BIGINT AS NewAudienceSum,
       sum(CASE WHEN is_first AND NOT seen_click THEN 1 ELSE 0 END)::BIGINT AS NewclickAudienceSum
FROM ranked
GROUP BY file_path, AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
