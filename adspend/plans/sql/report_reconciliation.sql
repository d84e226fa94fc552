, stored_counted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
                                     ORDER BY inserted_at DESC, _id DESC) AS rn
        FROM report_docs WHERE batch_id IS NOT NULL) WHERE rn = 1
    UNION ALL BY NAME
    SELECT *, 1 AS rn FROM report_docs WHERE batch_id IS NULL
), stored AS (
    SELECT AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour,
           sum(IsShowSum) AS IsShowSum, sum(IsClickSum) AS IsClickSum, sum(IsTakeBidSum) AS IsTakeBidSum,
           sum(IsSuccessBidSum) AS IsSuccessBidSum, sum(PaymentSum::DOUBLE) AS PaymentSum,
           sum(costSum::DOUBLE) AS costSum, sum(IndependentAudienceSum) AS IndependentAudienceSum,
           sum(IndependentAudienceclickAudienceSum) AS IndependentAudienceclickAudienceSum
    FROM stored_counted GROUP BY AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
), logged AS (
    SELECT AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour,
           sum(IsShow) AS IsShowSum, sum(IsClick) AS IsClickSum, sum(IsTakeBid) AS IsTakeBidSum,
           sum(IsSuccessBid) AS IsSuccessBidSum, sum(Payment::DOUBLE) AS PaymentSum,
           sum(cost::DOUBLE) AS costSum, sum(IndependentAudience) AS IndependentAudienceSum,
           sum(IndependentAudienceclickAudience) AS IndependentAudienceclickAudienceSum
    FROM derived GROUP BY AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
), both_sides AS (
    SELECT *, true AS in_stored, false AS in_log, -1 AS sign FROM stored
    UNION ALL BY NAME
    SELECT *, false AS in_stored, true AS in_log, 1 AS sign FROM logged
), summed AS (
    SELECT AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour,
           sum(sign * IsShowSum)::BIGINT AS IsShowSum_diff, sum(sign * IsClickSum)::BIGINT AS IsClickSum_diff,
           sum(sign * IsTakeBidSum)::BIGINT AS IsTakeBidSum_diff, sum(sign * IsSuccessBidSum)::BIGINT AS IsSuccessBidSum_diff,
           sum((sign * PaymentSum)::DECIMAL(38, 8))::DOUBLE AS PaymentSum_diff,
           sum((sign * costSum)::DECIMAL(38, 8))::DOUBLE AS costSum_diff,
           sum(sign * IndependentAudienceSum)::BIGINT AS IndependentAudienceSum_diff,
           sum(sign * IndependentAudienceclickAudienceSum)::BIGINT AS IndependentAudienceclickAudienceSum_diff,
           bool_or(in_stored) AS in_stored, bool_or(in_log) AS in_log
    FROM both_sides GROUP BY AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
)
SELECT AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour,
       CASE WHEN NOT in_log THEN 'only_stored' WHEN NOT in_stored THEN 'only_log'
            WHEN abs(IsShowSum_diff) <= 1e-6 AND abs(IsClickSum_diff) <= 1e-6 AND abs(IsTakeBidSum_diff) <= 1e-6
             AND abs(IsSuccessBidSum_diff) <= 1e-6 AND abs(PaymentSum_diff) <= 1e-6 AND abs(costSum_diff) <= 1e-6
             AND abs(IndependentAudienceSum_diff) <= 1e-6 AND abs(IndependentAudienceclickAudienceSum_diff) <= 1e-6
            THEN 'match' ELSE 'differs' END AS status,
       IsShowSum_diff, IsClickSum_diff, IsTakeBidSum_diff, IsSuccessBidSum_diff, PaymentSum_diff, costSum_diff,
       IndependentAudienceSum_diff, IndependentAudienceclickAudienceSum_diff
FROM summed
