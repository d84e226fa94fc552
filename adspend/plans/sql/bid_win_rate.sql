, daily AS (
    SELECT AdvertisersID, ReqDate, sum(IsTakeBid)::BIGINT AS bids, sum(IsSuccessBid)::BIGINT AS wins
    FROM derived GROUP BY AdvertisersID, ReqDate
)
SELECT *, CASE WHEN bids <> 0 THEN wins::DOUBLE / bids END AS win_rate FROM daily
