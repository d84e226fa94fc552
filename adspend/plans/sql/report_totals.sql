-- STANDALONE
WITH counted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
                                     ORDER BY inserted_at DESC, _id DESC) AS rn
        FROM report_docs WHERE batch_id IS NOT NULL) WHERE rn = 1
    UNION ALL BY NAME
    SELECT *, 1 AS rn FROM report_docs WHERE batch_id IS NULL
)
SELECT AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour,
       sum(IsShowSum)::BIGINT AS IsShowSum, sum(IsClickSum)::BIGINT AS IsClickSum,
       sum(IsTakeBidSum)::BIGINT AS IsTakeBidSum, sum(IsSuccessBidSum)::BIGINT AS IsSuccessBidSum,
       sum(PaymentSum::DOUBLE) AS PaymentSum, sum(costSum::DOUBLE) AS costSum,
       sum(IndependentAudienceSum)::BIGINT AS IndependentAudienceSum,
       sum(IndependentAudienceclickAudienceSum)::BIGINT AS IndependentAudienceclickAudienceSum
FROM counted
GROUP BY AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
