"""Monthly statements over a few made-up records."""

import datetime as dt

from adspend.plans import billing
from adspend.schema import RAW_FIELDS


def line(session, when, price, advertiser="a"):
    record = dict.fromkeys(RAW_FIELDS, "1") | {
        "SessionID": session, "AdvertisersID": advertiser, "ADOrderID": "300000", "ADCreativeID": "300000",
        "ADPlatformProviderID": "100000", "RequestMode": "2", "RequestDate": when, "WinPrice": price}
    return ",".join(record.values())


def test_records_are_billed_once_at_the_margins_of_their_time(spark):
    lines = [line("s1", "2024-02-01 10:00:00", "500"),            # before any margins: the price
             line("s2", "2024-03-01 9:05:00", "500"),             # at 0.5: twice the price
             line("s2", " 2024-03-01 9:05:00", "500 "),           # the same record, padded
             line("s3", "2024-03-02 23:00:00", "500"),            # margin 1: undefined
             line("s4", "2024-03-05", "500"),                     # rejected, too short a time
             line("s5", "2024-03-0510", "250", "b"),              # no full time: no margins
             line("s6", "2024-03-01 10:00:00", "0", "b"), "short,record"]
    df = spark.createDataFrame([("f", k, v) for k, v in enumerate(lines)], "file_path string, line_no bigint, value string")
    docs = spark.createDataFrame([(1, dt.datetime(2024, 3, 1, 9), 200, '{"a": 0.5}'), (2, dt.datetime(2024, 3, 2), 200, '{"a": 1}')],
                                 "snapshot_id bigint, fetched_at timestamp, status int, body string")
    got = {(r.AdvertisersID, r.month): tuple(r)[3:] for r in billing.statement(df, docs).collect()}
    assert got == {("a", "202402"): (1, 0.5, 0.0, 0), ("a", "202403"): (2, 1.0, 1.0, 1), ("b", None): (1, 0.25, 0.0, 0),
                   ("b", "202403"): (1, 0.0, 0.0, 0)}
