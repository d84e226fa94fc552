, users AS (
    SELECT AdvertisersID, ADOrderID, Uuid, sum(IsShow)::BIGINT AS frequency, sum(IsClick) AS clicks
    FROM derived WHERE IsShow = 1 OR IsClick = 1 GROUP BY AdvertisersID, ADOrderID, Uuid
)
SELECT AdvertisersID, ADOrderID, frequency, count(*) AS users, sum(clicks)::BIGINT AS clicks
FROM users GROUP BY AdvertisersID, ADOrderID, frequency
