, per_file AS (
    SELECT *,
           CASE WHEN row_number() OVER (
                    PARTITION BY AdvertisersID, ADOrderID, ADCreativeID, Uuid
                    ORDER BY file_path, ReqDate ASC NULLS LAST, ReqHour ASC NULLS LAST, RequestDate,
                             SessionID, line_no) = 1 THEN 1 ELSE 0 END AS first_file
    FROM derived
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
       sum(first_file)::BIGINT AS NewAudienceSum,
       sum(first_file)::BIGINT AS NewclickAudienceSum
FROM per_file
GROUP BY file_path, AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
