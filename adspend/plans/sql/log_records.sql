-- Shared DuckDB definitions of the ad-log record rules, used as the
-- reference statement of what the Spark jobs compute.  Each query file in
-- this folder is appended to this WITH list.
WITH split_lines AS (
    SELECT file_path, line_no, value,
           string_split(rtrim(value, ','), ',') AS parts
    FROM adlog_lines
),
fields AS (
    SELECT file_path, line_no, value, len(parts) AS n_fields,
           regexp_replace(parts[1],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS SessionID,
           regexp_replace(parts[2],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS AdvertisersID,
           regexp_replace(parts[3],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ADOrderID,
           regexp_replace(parts[4],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ADCreativeID,
           regexp_replace(parts[5],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ADPlatformProviderID,
           regexp_replace(parts[6],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS SDKVersionNumber,
           regexp_replace(parts[7],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS AdPlatformKey,
           regexp_replace(parts[8],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS PutInModelType,
           regexp_replace(parts[9],  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS RequestMode,
           regexp_replace(parts[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ADPrice,
           regexp_replace(parts[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ADPPPrice,
           regexp_replace(parts[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS RequestDate,
           regexp_replace(parts[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Ip,
           regexp_replace(parts[14], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS AppID,
           regexp_replace(parts[15], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS AppName,
           regexp_replace(parts[16], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Uuid,
           regexp_replace(parts[17], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Device,
           regexp_replace(parts[18], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Client,
           regexp_replace(parts[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS OsVersion,
           regexp_replace(parts[20], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Density,
           regexp_replace(parts[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Pw,
           regexp_replace(parts[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Ph,
           regexp_replace(parts[23], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Long,
           regexp_replace(parts[24], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Lat,
           regexp_replace(parts[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ProvinceName,
           regexp_replace(parts[26], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS CityName,
           regexp_replace(parts[27], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ISPID,
           regexp_replace(parts[28], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ISPName,
           regexp_replace(parts[29], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS NetworkMannerID,
           regexp_replace(parts[30], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS NetworkMannerName,
           regexp_replace(parts[31], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS IsEffective,
           regexp_replace(parts[32], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS IsBilling,
           regexp_replace(parts[33], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS AdSpaceType,
           regexp_replace(parts[34], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS AdSpaceTypeName,
           regexp_replace(parts[35], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DeviceType,
           regexp_replace(parts[36], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ProcessNode,
           regexp_replace(parts[37], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS AppType,
           regexp_replace(parts[38], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS District,
           regexp_replace(parts[39], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS PayMode,
           regexp_replace(parts[40], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS IsBid,
           regexp_replace(parts[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BidPrice,
           regexp_replace(parts[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS WinPrice,
           regexp_replace(parts[43], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS IsWin,
           regexp_replace(parts[44], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Cur,
           regexp_replace(parts[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Rate,
           regexp_replace(parts[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS CnyWinPrice
    FROM split_lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(RequestMode, '[+-]?[0-9]+') THEN TRY_CAST(RequestMode AS INTEGER) END AS mode_i,
           CASE WHEN regexp_full_match(ADPlatformProviderID, '[+-]?[0-9]+') THEN TRY_CAST(ADPlatformProviderID AS INTEGER) END AS prov_i,
           CASE WHEN regexp_full_match(ADOrderID, '[+-]?[0-9]+') THEN TRY_CAST(ADOrderID AS INTEGER) END AS order_i,
           CASE WHEN regexp_full_match(ADCreativeID, '[+-]?[0-9]+') THEN TRY_CAST(ADCreativeID AS INTEGER) END AS creative_i,
           CASE WHEN regexp_full_match(WinPrice, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(WinPrice AS DOUBLE))
                THEN TRY_CAST(WinPrice AS DOUBLE) END AS price
    FROM fields
),
gated AS (
    SELECT *,
           coalesce(prov_i >= 100000 AND IsEffective = '1' AND IsBilling = '1', false) AS auction,
           coalesce(prov_i >= 100000 AND IsEffective = '1' AND IsBilling = '1' AND IsBid = '1'
                    AND order_i > 200000 AND creative_i > 200000, false) AS billable
    FROM typed
),
classified AS (
    SELECT *,
           CASE WHEN n_fields < 46 THEN 'short_record'
                WHEN RequestMode <> '' AND mode_i IS NULL THEN 'bad_request_mode'
                WHEN ADPlatformProviderID <> '' AND prov_i IS NULL THEN 'bad_provider_id'
                WHEN RequestDate <> '' AND length(replace(replace(RequestDate, '-', ''), ' ', '')) < 10 THEN 'bad_request_date'
                WHEN coalesce(prov_i >= 100000, false) AND ADOrderID <> '' AND ADCreativeID <> '' AND order_i IS NULL THEN 'bad_order_id'
                WHEN coalesce(prov_i >= 100000, false) AND ADOrderID <> '' AND ADCreativeID <> ''
                     AND coalesce(order_i > 200000, false) AND creative_i IS NULL THEN 'bad_creative_id'
                WHEN billable AND price IS NULL THEN 'bad_win_price'
           END AS reason
    FROM gated
),
accepted AS (
    SELECT * FROM classified WHERE reason IS NULL
),
derived AS (
    SELECT *,
           CASE WHEN mode_i = 2 AND IsEffective = '1' THEN 1 ELSE 0 END AS IsShow,
           CASE WHEN mode_i = 3 AND IsEffective = '1' THEN 1 ELSE 0 END AS IsClick,
           CASE WHEN auction AND IsBid = '1' THEN 1 ELSE 0 END AS IsTakeBid,
           CASE WHEN auction AND IsWin = '1' THEN 1 ELSE 0 END AS IsSuccessBid,
           CASE WHEN RequestDate <> '' THEN substring(replace(replace(RequestDate, '-', ''), ' ', ''), 1, 8) END AS ReqDate,
           CASE WHEN RequestDate <> '' THEN substring(replace(replace(RequestDate, '-', ''), ' ', ''), 9, 2) END AS ReqHour,
           CASE WHEN RequestMode = '2' AND IsEffective = '1' THEN 1 ELSE 0 END AS IndependentAudience,
           CASE WHEN RequestMode = '3' AND IsEffective = '1' THEN 1 ELSE 0 END AS IndependentAudienceclickAudience,
           CASE WHEN billable AND price > 0 THEN price / 1000 ELSE 0.0 END::DOUBLE AS Payment,
           CASE WHEN billable THEN price / 1000 ELSE 0.0 END::DOUBLE AS cost
    FROM accepted
),
first_seen AS (
    SELECT *,
           CASE WHEN row_number() OVER (
                    PARTITION BY AdvertisersID, ADOrderID, ADCreativeID, Uuid
                    ORDER BY ReqDate ASC NULLS LAST, ReqHour ASC NULLS LAST, RequestDate, SessionID,
                             file_path, line_no) = 1 THEN 1 ELSE 0 END AS first_any,
           CASE WHEN IsShow = 1 AND row_number() OVER (
                    PARTITION BY AdvertisersID, ADOrderID, ADCreativeID, Uuid, IsShow
                    ORDER BY ReqDate ASC NULLS LAST, ReqHour ASC NULLS LAST, RequestDate, SessionID,
                             file_path, line_no) = 1 THEN 1 ELSE 0 END AS first_show,
           CASE WHEN IsClick = 1 AND row_number() OVER (
                    PARTITION BY AdvertisersID, ADOrderID, ADCreativeID, Uuid, IsClick
                    ORDER BY ReqDate ASC NULLS LAST, ReqHour ASC NULLS LAST, RequestDate, SessionID,
                             file_path, line_no) = 1 THEN 1 ELSE 0 END AS first_click
    FROM derived
)
