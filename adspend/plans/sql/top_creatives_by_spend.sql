, daily AS (
    SELECT AdvertisersID, ReqDate, ADOrderID, ADCreativeID,
           sum(Payment::DOUBLE) AS PaymentSum
    FROM derived WHERE ReqDate IS NOT NULL
    GROUP BY AdvertisersID, ReqDate, ADOrderID, ADCreativeID
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY AdvertisersID, ReqDate
                                 ORDER BY PaymentSum DESC, ADOrderID, ADCreativeID) AS rank
    FROM daily
)
SELECT AdvertisersID, ReqDate, rank::INTEGER AS rank, ADOrderID, ADCreativeID, PaymentSum
FROM ranked WHERE rank <= 3
