, hours AS (
    SELECT file_path, regexp_extract(file_path, 'adlog-([0-9]{10})', 1) AS file_hour,
           ReqDate || ReqHour AS req_hour
    FROM derived
), flagged AS (
    SELECT file_path, req_hour,
           coalesce(regexp_full_match(req_hour, '[0-9]{10}') AND req_hour < file_hour, false) AS late
    FROM hours
)
SELECT file_path, count(*)::BIGINT AS records, sum(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS late,
       min(CASE WHEN late THEN req_hour END) AS earliest
FROM flagged GROUP BY file_path
