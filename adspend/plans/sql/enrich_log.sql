SELECT file_path, line_no, SessionID, AdvertisersID, ADOrderID, ADCreativeID, ADPlatformProviderID,
       SDKVersionNumber, AdPlatformKey, PutInModelType, RequestMode, ADPrice, ADPPPrice, RequestDate, Ip,
       AppID, AppName, Uuid, Device, Client, OsVersion, Density, Pw, Ph, Long, Lat, ProvinceName, CityName,
       ISPID, ISPName, NetworkMannerID, NetworkMannerName, IsEffective, IsBilling, AdSpaceType,
       AdSpaceTypeName, DeviceType, ProcessNode, AppType, District, PayMode, IsBid, BidPrice, WinPrice,
       IsWin, Cur, Rate, CnyWinPrice,
       IsShow::INTEGER AS IsShow, IsClick::INTEGER AS IsClick, IsTakeBid::INTEGER AS IsTakeBid,
       IsSuccessBid::INTEGER AS IsSuccessBid, ReqDate, ReqHour,
       IndependentAudience::INTEGER AS IndependentAudience,
       IndependentAudienceclickAudience::INTEGER AS IndependentAudienceclickAudience,
       Payment, cost, first_any::INTEGER AS NewAudience, first_any::INTEGER AS NewclickAudience
FROM first_seen
