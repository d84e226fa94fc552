, reached AS (
    SELECT DISTINCT AdvertisersID, ADOrderID, Uuid FROM derived WHERE IsShow = 1
), totals AS (
    SELECT AdvertisersID, ADOrderID, count(*) AS users FROM reached GROUP BY ALL
)
SELECT a.AdvertisersID AS AdvertisersID1, a.ADOrderID AS ADOrderID1, b.AdvertisersID AS AdvertisersID2,
       b.ADOrderID AS ADOrderID2, s.users AS users1, t.users AS users2, count(*) AS shared
FROM reached a
JOIN reached b ON a.Uuid = b.Uuid AND (a.AdvertisersID, a.ADOrderID) < (b.AdvertisersID, b.ADOrderID)
JOIN totals s ON s.AdvertisersID = a.AdvertisersID AND s.ADOrderID = a.ADOrderID
JOIN totals t ON t.AdvertisersID = b.AdvertisersID AND t.ADOrderID = b.ADOrderID
GROUP BY ALL
