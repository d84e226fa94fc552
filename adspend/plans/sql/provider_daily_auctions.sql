SELECT ADPlatformProviderID, ReqDate, count(*)::BIGINT AS records,
       sum(IsTakeBid)::BIGINT AS bids, sum(IsSuccessBid)::BIGINT AS wins,
       sum(cost::DOUBLE) AS costSum
FROM derived
GROUP BY ADPlatformProviderID, ReqDate
