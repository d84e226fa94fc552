SELECT AdvertisersID, ReqDate,
       sum(IsShow)::BIGINT AS IsShowSum,
       sum(IsClick)::BIGINT AS IsClickSum,
       sum(IsTakeBid)::BIGINT AS IsTakeBidSum,
       sum(IsSuccessBid)::BIGINT AS IsSuccessBidSum,
       sum(Payment::DOUBLE) AS PaymentSum,
       sum(cost::DOUBLE) AS costSum,
       sum(IndependentAudience)::BIGINT AS IndependentAudienceSum,
       sum(IndependentAudienceclickAudience)::BIGINT AS IndependentAudienceclickAudienceSum,
       sum(first_any)::BIGINT AS NewAudienceSum,
       sum(first_any)::BIGINT AS NewclickAudienceSum
FROM first_seen
GROUP BY AdvertisersID, ReqDate
