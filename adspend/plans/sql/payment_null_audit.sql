SELECT AdvertisersID, count(*)::BIGINT AS records, count(margin)::BIGINT AS with_margin,
       sum(CASE WHEN margin IS NULL THEN 1 ELSE 0 END)::BIGINT AS absent
FROM priced WHERE margin_payment IS NULL GROUP BY AdvertisersID
