"""Business rules on small hand-built ad records, including odd ones.

All records here are made up for the tests: a base record with one or two
fields changed per case.
"""

import datetime as dt
import tempfile

import pytest

from adspend.operators import report as rep
from adspend.operators.audience import with_first_seen
from adspend.operators.enrich import derive
from adspend.operators.parse import accepted, parse_records, rejected
from adspend.operators.pricing import MISSING_PRICE, MISSING_ZERO, join_margins, margin_payment
from adspend.schema import LINE_ID, RAW_FIELDS
from adspend.sources.margins import BadMarginError, load_snapshot, snapshot_states

BASE = {
    "SessionID": "s1", "AdvertisersID": "102", "ADOrderID": "200001", "ADCreativeID": "200001",
    "ADPlatformProviderID": "100000", "SDKVersionNumber": "1.0", "AdPlatformKey": "key",
    "PutInModelType": "1", "RequestMode": "2", "ADPrice": "0", "ADPPPrice": "0",
    "RequestDate": "2015-09-11 09:05:00", "Ip": "192.0.2.1", "AppID": "app1", "AppName": "demo",
    "Uuid": "u1", "Device": "phone", "Client": "1", "OsVersion": "5.0", "Density": "2.0", "Pw": "720",
    "Ph": "1280", "Long": "0.0", "Lat": "0.0", "ProvinceName": "prov", "CityName": "city", "ISPID": "1",
    "ISPName": "isp", "NetworkMannerID": "1", "NetworkMannerName": "wifi", "IsEffective": "1",
    "IsBilling": "1", "AdSpaceType": "1", "AdSpaceTypeName": "banner", "DeviceType": "1",
    "ProcessNode": "1", "AppType": "1", "District": "dist", "PayMode": "1", "IsBid": "1",
    "BidPrice": "600", "WinPrice": "500", "IsWin": "1", "Cur": "CNY", "Rate": "1", "CnyWinPrice": "500",
}


def line(**change) -> str:
    rec = {**BASE, **change}
    return ",".join(rec[f] for f in RAW_FIELDS)


def lines_df(spark, values, file_path="f.log"):
    return spark.createDataFrame([(file_path, i + 1, v) for i, v in enumerate(values)],
                                 "file_path string, line_no bigint, value string")


FLAG_CASES = {
    "G01": ({}, (1, 0, 1, 1, 1, 0, 0.5, 0.5)),
    "G02": ({"RequestMode": "3"}, (0, 1, 1, 1, 0, 1, 0.5, 0.5)),
    "G03": ({"RequestMode": "02"}, (1, 0, 1, 1, 0, 0, 0.5, 0.5)),
    "G04": ({"RequestMode": "1"}, (0, 0, 1, 1, 0, 0, 0.5, 0.5)),
    "G05": ({"RequestMode": ""}, (0, 0, 1, 1, 0, 0, 0.5, 0.5)),
    "G06": ({"IsEffective": "0"}, (0, 0, 0, 0, 0, 0, 0.0, 0.0)),
    "G07": ({"IsBilling": "0"}, (1, 0, 0, 0, 1, 0, 0.0, 0.0)),
    "G08": ({"IsBid": "0"}, (1, 0, 0, 1, 1, 0, 0.0, 0.0)),
    "G09": ({"IsWin": "0"}, (1, 0, 1, 0, 1, 0, 0.5, 0.5)),
    "G10": ({"ADPlatformProviderID": "99999"}, (1, 0, 0, 0, 1, 0, 0.0, 0.0)),
    "G11": ({"ADPlatformProviderID": ""}, (1, 0, 0, 0, 1, 0, 0.0, 0.0)),
    "G12": ({"ADOrderID": "200000"}, (1, 0, 1, 1, 1, 0, 0.0, 0.0)),
    "G13": ({"ADCreativeID": "200000"}, (1, 0, 1, 1, 1, 0, 0.0, 0.0)),
    "G14": ({"WinPrice": "-500"}, (1, 0, 1, 1, 1, 0, 0.0, -0.5)),
    "G15": ({"WinPrice": "", "IsBid": "0"}, (1, 0, 0, 1, 1, 0, 0.0, 0.0)),
    "G16": ({"ADOrderID": "x", "ADPlatformProviderID": "99999"}, (1, 0, 0, 0, 1, 0, 0.0, 0.0)),
    "G17": ({"RequestMode": "\t2\t"}, (1, 0, 1, 1, 1, 0, 0.5, 0.5)),
    "G18": ({"CnyWinPrice": "500,extra"}, (1, 0, 1, 1, 1, 0, 0.5, 0.5)),
    "plus_sign": ({"RequestMode": "+2"}, (1, 0, 1, 1, 0, 0, 0.5, 0.5)),
    "nbsp_kept": ({"IsEffective": "1 "}, (0, 0, 0, 0, 0, 0, 0.0, 0.0)),
}


def test_flags_and_money(spark):
    names = list(FLAG_CASES)
    df = lines_df(spark, [line(**FLAG_CASES[n][0]) for n in names])
    got = derive(accepted(parse_records(df, LINE_ID))).orderBy("line_no").collect()
    assert len(got) == len(names)
    cols = ["IsShow", "IsClick", "IsTakeBid", "IsSuccessBid", "IndependentAudience",
            "IndependentAudienceclickAudience", "Payment", "cost"]
    for name, row in zip(names, got):
        assert tuple(row[c] for c in cols) == FLAG_CASES[name][1], name


REJECT_CASES = {
    "R01": (",".join(line().split(",")[:44]), "short_record"),
    "R02": (",".join(line().split(",")[:45]), "short_record"),
    "R03": (line(CnyWinPrice=""), "short_record"),
    "R04": (line(RequestMode="x"), "bad_request_mode"),
    "R05": (line(ADPlatformProviderID="2147483648"), "bad_provider_id"),
    "R06": (line(RequestDate="2015-09-11"), "bad_request_date"),
    "R07": (line(ADOrderID="x"), "bad_order_id"),
    "R08": (line(ADCreativeID="x"), "bad_creative_id"),
    "R09": (line(WinPrice=""), "bad_win_price"),
    "R10": (line(WinPrice="NaN"), "bad_win_price"),
    "infinite": (line(WinPrice="Infinity"), "bad_win_price"),
    "overflow": (line(WinPrice="1e999"), "bad_win_price"),
    "full_width": (line(RequestMode="２"), "bad_request_mode"),
    "decimal_mode": (line(RequestMode="2.0"), "bad_request_mode"),
    "first_wins": (line(RequestMode="x", ADPlatformProviderID="y"), "bad_request_mode"),
    "empty_line": ("", "short_record"),
    "trailing_commas": (line() + ",,,", None),
    "quoted_comma": (line(AppName='"a,b"'), None),
}


def test_reject_reasons(spark):
    names = list(REJECT_CASES)
    df = lines_df(spark, [REJECT_CASES[n][0] for n in names])
    parsed = parse_records(df, LINE_ID)
    reasons = {r.line_no: r.reason for r in rejected(parsed, LINE_ID).collect()}
    for i, name in enumerate(names):
        assert reasons.get(i + 1) == REJECT_CASES[name][1], name
    assert accepted(parsed).count() + len(reasons) == len(names)


BUCKET_CASES = [
    ("2015-09-11 09:05:00", "20150911", "09"),
    ("20150911235959", "20150911", "23"),
    ("2015-09-11 9:05:00", "20150911", "9:"),
    ("2015-09-11T09:05:00", "20150911", "T0"),
    ("", None, None),
]


def test_time_buckets(spark):
    df = lines_df(spark, [line(RequestDate=d) for d, _, _ in BUCKET_CASES])
    got = derive(accepted(parse_records(df, LINE_ID))).orderBy("line_no").collect()
    assert [(r.ReqDate, r.ReqHour) for r in got] == [(d, h) for _, d, h in BUCKET_CASES]


MARGIN_CASES = [
    ({}, '{"102": 0.2}', 0.625, 0.625),
    ({}, '{"103": 0.5}', 1.0, 0.5),
    ({}, "{}", 1.0, 0.5),
    ({}, "[1]", 0.5, 0.5),
    ({}, "oops", 0.5, 0.5),
    ({"AdvertisersID": ""}, '{"102": 0.2}', 0.5, 0.5),
    ({"WinPrice": "0"}, '{"102": 0.2}', 0.0, 0.0),
    ({"WinPrice": "2000"}, '{"103": 0.5}', -2.0, 2.0),
    ({"WinPrice": "1000"}, '{"103": 0.5}', None, 1.0),
    ({}, '{"102": 1}', None, None),
    ({}, '{\n  "102": 0.2,\n  "102": 0.5\n}', 1.0, 1.0),
]


def docs_df(spark, body, status=200):
    return spark.createDataFrame([(1, dt.datetime(2024, 3, 1), "http://margins.invalid", status, body)],
                                 "snapshot_id bigint, fetched_at timestamp, url string, status int, body string")


@pytest.mark.parametrize("change,body,price_rule,zero_rule", MARGIN_CASES)
def test_margin_payment(spark, change, body, price_rule, zero_rule):
    snap = load_snapshot(spark, docs_df(spark, body))
    records = join_margins(accepted(parse_records(lines_df(spark, [line(**change)]), LINE_ID)), snap)
    for missing, want in [(MISSING_PRICE, price_rule), (MISSING_ZERO, zero_rule)]:
        got = derive(records, payment=margin_payment(snap.is_object, missing)).collect()[0].Payment
        assert (got is None and want is None) or abs(got - want) < 1e-12, (body, missing, got, want)


def test_bad_margin_fails_before_output(spark):
    with pytest.raises(BadMarginError):
        load_snapshot(spark, docs_df(spark, '{"102": "0.3"}'))


def test_snapshot_states(spark):
    bodies = [('{"1": 0.1, "2": -0.05}', 200, "ok", 2), ("{}", 200, "ok", 0), ("null", 200, "not_object", None),
              ("[0.2]", 200, "not_object", None), ('{"1": null}', 200, "bad_margin", 1),
              ("<html>502</html>", 502, "fetch_failed", None), (None, None, "fetch_failed", None)]
    docs = spark.createDataFrame([(i, dt.datetime(2024, 3, 1), "u", st, b) for i, (b, st, _, _) in enumerate(bodies)],
                                 "snapshot_id bigint, fetched_at timestamp, url string, status int, body string")
    got = {r.snapshot_id: (r.state, r.entries) for r in snapshot_states(spark, docs).collect()}
    assert got == {i: (s, e) for i, (_, _, s, e) in enumerate(bodies)}


FIRST_SEEN = [
    (1, "2015-09-11 09:05:00", "u1", "2", 1, 1, 0),
    (1, "2015-09-11 09:10:00", "u1", "3", 0, 0, 1),
    (1, "2015-09-11 09:20:00", "u2", "1", 1, 0, 0),
    (2, "2015-09-11 09:40:00", "u1", "2", 0, 0, 0),
    (2, "2015-09-11 10:00:00", "u2", "2", 0, 1, 0),
    (2, "2015-09-11 10:05:00", "u3", "3", 1, 0, 1),
]


def test_first_seen_across_batches_and_replay(spark):
    from adspend.operators.registry import AudienceRegistry
    from adspend.operators.audience import new_registry_rows
    reg = AudienceRegistry(spark, tempfile.mkdtemp(prefix="adspend-test-registry-"))
    gated_reg = AudienceRegistry(spark, tempfile.mkdtemp(prefix="adspend-test-gated-registry-"))
    deltas = {}
    for attempt in range(2):
        for batch in (1, 2):
            rows = [r for r in FIRST_SEEN if r[0] == batch]
            df = lines_df(spark, [line(RequestDate=d, Uuid=u, RequestMode=m, SessionID=f"s{i}")
                                  for i, (_, d, u, m, *_r) in enumerate(rows)], file_path=f"b{batch}.log")
            records = derive(accepted(parse_records(df, LINE_ID)))
            earlier = reg.rows(before_batch=batch)
            gated_earlier = gated_reg.rows(before_batch=batch)
            flags = with_first_seen(records, earlier).orderBy("line_no").collect()
            gated = with_first_seen(records, gated_earlier, gated=True).orderBy("line_no").collect()
            for r, f, g in zip(rows, flags, gated):
                assert (f.NewAudience, f.NewclickAudience) == (r[4], r[4])
                assert (g.NewAudience, g.NewclickAudience) == (r[5], r[6])
            report = rep.report_with_new_audiences(records, earlier)
            deltas[(attempt, batch)] = sorted(
                (x.ReqHour, x.IsShowSum, x.IsClickSum, x.IsTakeBidSum, x.PaymentSum, x.NewAudienceSum)
                for x in report.collect())
            reg.append(new_registry_rows(records, earlier, batch))
            gated_reg.append(new_registry_rows(records, gated_earlier, batch, gated=True))
    assert deltas[(0, 1)] == [("09", 1, 1, 3, 1.5, 2)]
    assert deltas[(0, 2)] == [("09", 1, 0, 1, 0.5, 0), ("10", 1, 1, 2, 1.0, 1)]
    assert deltas[(1, 1)] == deltas[(0, 1)] and deltas[(1, 2)] == deltas[(0, 2)]


def test_colliding_legacy_keys_are_two_audiences(spark):
    df = lines_df(spark, [line(AdvertisersID="1", ADOrderID="23"), line(AdvertisersID="12", ADOrderID="3")])
    records = derive(accepted(parse_records(df, LINE_ID)))
    assert sum(r.NewAudience for r in with_first_seen(records).collect()) == 2


def test_repeated_lines_count_each_time_but_are_new_once(spark):
    df = lines_df(spark, [line(), line(), line(SessionID="s2")])
    records = derive(accepted(parse_records(df, LINE_ID)))
    report = rep.report_with_new_audiences(records).collect()
    assert [(r.IsShowSum, r.NewAudienceSum, r.NewclickAudienceSum) for r in report] == [(3, 1, 1)]


def test_exact_copies_of_a_line_are_new_once_when_lines_may_repeat(spark):
    df = spark.createDataFrame([("f.log", 1, line()), ("f.log", 1, line())],
                               "file_path string, line_no bigint, value string")
    records = derive(accepted(parse_records(df, LINE_ID)))
    flags = with_first_seen(records, unique_lines=False).collect()
    assert sorted(r.NewAudience for r in flags) == [0, 1]


def reports_hourly(spark, tables):
    from adspend.plans import reports
    return reports.hourly_report(spark, tables).collect()
