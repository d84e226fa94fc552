, report AS (
    SELECT AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour,
           sum(IsShow)::BIGINT AS IsShowSum, sum(IsClick)::BIGINT AS IsClickSum
    FROM derived GROUP BY AdvertisersID, ADOrderID, ADCreativeID, ReqDate, ReqHour
)
SELECT *, CASE WHEN IsShowSum <> 0 THEN IsClickSum::DOUBLE / IsShowSum END AS ctr FROM report
