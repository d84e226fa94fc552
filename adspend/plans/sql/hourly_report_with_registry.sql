SELECT AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour,
       sum(IsShow)::BIGINT AS IsShowSum,
       sum(IsClick)::BIGINT AS IsClickSum,
       sum(IsTakeBid)::BIGINT AS IsTakeBidSum,
       sum(IsSuccessBid)::BIGINT AS IsSuccessBidSum,
       sum(Payment::DOUBLE) AS PaymentSum,
       sum(cost::DOUBLE) AS costSum,
       sum(IndependentAudience)::BIGINT AS IndependentAudienceSum,
       sum(IndependentAudienceclickAudience)::BIGINT AS IndependentAudienceclickAudienceSum,
       sum(CASE WHEN first_any = 1 AND NOT seen_show THEN 1 ELSE 0 END)::BIGINT AS NewAudienceSum,
       sum(CASE WHEN first_any = 1 AND NOT seen_click THEN 1 ELSE 0 END)::BIGINT AS NewclickAudienceSum
FROM flagged
GROUP BY AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
