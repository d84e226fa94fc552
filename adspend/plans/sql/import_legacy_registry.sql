, campaigns AS (
    SELECT AdvertisersID, ADOrderID, ADCreativeID FROM report_docs
    UNION
    SELECT AdvertisersID, ADOrderID, ADCreativeID FROM accepted
), named AS (
    SELECT k.kind, c.*, k.prefix || AdvertisersID || ADOrderID || ADCreativeID AS beginning
    FROM campaigns c, (VALUES ('show', 'ASS'), ('click', 'ASSClick')) k(kind, prefix)
    WHERE AdvertisersID <> '' AND ADOrderID <> '' AND ADCreativeID <> ''
), readings AS (
    SELECT s.row_key, n.*, substr(s.row_key, length(n.beginning) + 1) AS Uuid,
           count(n.kind) OVER (PARTITION BY s.row_key) AS readings
    FROM (SELECT DISTINCT row_key FROM seen_audiences) s LEFT JOIN named n ON starts_with(s.row_key, n.beginning)
)
SELECT DISTINCT row_key, readings, CASE WHEN readings = 1 THEN kind END AS kind,
       CASE WHEN readings = 1 THEN AdvertisersID END AS AdvertisersID,
       CASE WHEN readings = 1 THEN ADOrderID END AS ADOrderID,
       CASE WHEN readings = 1 THEN ADCreativeID END AS ADCreativeID, CASE WHEN readings = 1 THEN Uuid END AS Uuid
FROM readings
