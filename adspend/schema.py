"""Column names and types of the ad log and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 46 positional fields of one raw ad record, in file order.
RAW_FIELDS = [
    "SessionID", "AdvertisersID", "ADOrderID", "ADCreativeID", "ADPlatformProviderID",
    "SDKVersionNumber", "AdPlatformKey", "PutInModelType", "RequestMode", "ADPrice",
    "ADPPPrice", "RequestDate", "Ip", "AppID", "AppName", "Uuid", "Device", "Client",
    "OsVersion", "Density", "Pw", "Ph", "Long", "Lat", "ProvinceName", "CityName", "ISPID",
    "ISPName", "NetworkMannerID", "NetworkMannerName", "IsEffective", "IsBilling",
    "AdSpaceType", "AdSpaceTypeName", "DeviceType", "ProcessNode", "AppType", "District",
    "PayMode", "IsBid", "BidPrice", "WinPrice", "IsWin", "Cur", "Rate", "CnyWinPrice",
]
N_FIELDS = len(RAW_FIELDS)

# The 12 columns derived per record, in table order, with their types.
DERIVED_FIELDS = [
    ("IsShow", T.IntegerType()),
    ("IsClick", T.IntegerType()),
    ("IsTakeBid", T.IntegerType()),
    ("IsSuccessBid", T.IntegerType()),
    ("ReqDate", T.StringType()),
    ("ReqHour", T.StringType()),
    ("IndependentAudience", T.IntegerType()),
    ("IndependentAudienceclickAudience", T.IntegerType()),
    ("Payment", T.DoubleType()),
    ("cost", T.DoubleType()),
    ("NewAudience", T.IntegerType()),
    ("NewclickAudience", T.IntegerType()),
]
DERIVED_NAMES = [name for name, _ in DERIVED_FIELDS]

# Identity of one line of a log file.
LINE_ID = ["file_path", "line_no"]

# The audience key: a user of one creative of one order of one advertiser.
AUDIENCE_KEY = ["AdvertisersID", "ADOrderID", "ADCreativeID", "Uuid"]

# Namespaces of the audience registry.
SHOW, CLICK = "show", "click"

# Group key of the hourly report.
REPORT_KEY = ["AdvertisersID", "ADOrderID", "ADCreativeID", "ReqDate", "ReqHour"]

# Measures of the hourly report, in output order: (output name, summed column).
REPORT_MEASURES = [
    ("IsShowSum", "IsShow"),
    ("IsClickSum", "IsClick"),
    ("IsTakeBidSum", "IsTakeBid"),
    ("IsSuccessBidSum", "IsSuccessBid"),
    ("PaymentSum", "Payment"),
    ("costSum", "cost"),
    ("IndependentAudienceSum", "IndependentAudience"),
    ("IndependentAudienceclickAudienceSum", "IndependentAudienceclickAudience"),
    ("NewAudienceSum", "NewAudience"),
    ("NewclickAudienceSum", "NewclickAudience"),
]
REPORT_SUMS = [out for out, _ in REPORT_MEASURES]
MONEY_SUMS = ["PaymentSum", "costSum"]

# The eight event and money sums that a stored report document carries.
DOCUMENT_SUMS = REPORT_SUMS[:8]
DOCUMENT_COLUMNS = REPORT_KEY + DOCUMENT_SUMS

REGISTRY_COLUMNS = ["kind"] + AUDIENCE_KEY + ["batch_id"]

REJECT_REASONS = [
    "short_record",
    "bad_request_mode",
    "bad_provider_id",
    "bad_request_date",
    "bad_order_id",
    "bad_creative_id",
    "bad_win_price",
]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
