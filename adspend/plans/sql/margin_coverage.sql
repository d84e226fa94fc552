SELECT AdvertisersID, count(*)::BIGINT AS records, any_value(margin) AS margin, any_value(margin) IS NOT NULL AS covered
FROM priced WHERE billable AND price > 0 AND AdvertisersID <> '' GROUP BY AdvertisersID
