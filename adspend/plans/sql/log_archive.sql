, copies AS (
    SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY SessionID, AdvertisersID, ADOrderID, ADCreativeID,
               ADPlatformProviderID, SDKVersionNumber, AdPlatformKey, PutInModelType, RequestMode, ADPrice, ADPPPrice,
               RequestDate, Ip, AppID, AppName, Uuid, Device, Client, OsVersion, Density, Pw, Ph, Long, Lat,
               ProvinceName, CityName, ISPID, ISPName, NetworkMannerID, NetworkMannerName, IsEffective, IsBilling,
               AdSpaceType, AdSpaceTypeName, DeviceType, ProcessNode, AppType, District, PayMode, IsBid, BidPrice,
               WinPrice, IsWin, Cur, Rate, CnyWinPrice) AS copies
    FROM derived
    WINDOW w AS (PARTITION BY SessionID, AdvertisersID, ADOrderID, ADCreativeID,
               ADPlatformProviderID, SDKVersionNumber, AdPlatformKey, PutInModelType, RequestMode, ADPrice, ADPPPrice,
               RequestDate, Ip, AppID, AppName, Uuid, Device, Client, OsVersion, Density, Pw, Ph, Long, Lat,
               ProvinceName, CityName, ISPID, ISPName, NetworkMannerID, NetworkMannerName, IsEffective, IsBilling,
               AdSpaceType, AdSpaceTypeName, DeviceType, ProcessNode, AppType, District, PayMode, IsBid, BidPrice,
               WinPrice, IsWin, Cur, Rate, CnyWinPrice ORDER BY file_path, line_no)
)
SELECT file_path, line_no, copies, ReqDate, ReqHour, SessionID, AdvertisersID, ADOrderID, ADCreativeID,
       ADPlatformProviderID, SDKVersionNumber, AdPlatformKey, PutInModelType, RequestMode, ADPrice, ADPPPrice,
       RequestDate, Ip, AppID, AppName, Uuid, Device, Client, OsVersion, Density, Pw, Ph, Long, Lat,
       ProvinceName, CityName, ISPID, ISPName, NetworkMannerID, NetworkMannerName, IsEffective, IsBilling,
       AdSpaceType, AdSpaceTypeName, DeviceType, ProcessNode, AppType, District, PayMode, IsBid, BidPrice,
       WinPrice, IsWin, Cur, Rate, CnyWinPrice
FROM copies WHERE n = 1
