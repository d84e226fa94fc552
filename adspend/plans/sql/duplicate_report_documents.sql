-- STANDALONE
SELECT batch_id, AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour, count(*)::BIGINT AS documents,
       count(DISTINCT (IsShowSum, IsClickSum, IsTakeBidSum, IsSuccessBidSum, PaymentSum, costSum,
                       IndependentAudienceSum, IndependentAudienceclickAudienceSum)) = 1 AS identical
FROM report_docs WHERE batch_id IS NOT NULL
GROUP BY batch_id, AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
HAVING count(*) >= 2
