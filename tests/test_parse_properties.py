"""Parsing and validation agree with a plain-Python statement of the rules on random lines.

The lines are made up for the test from fragments that hit the edge
cases: separators, control characters, byte-order marks, signs, points,
exponents, full-width digits and words such as NaN.
"""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adspend.operators.enrich import derive
from adspend.operators.parse import accepted, parse_for_reports, parse_records
from adspend.schema import LINE_ID, N_FIELDS, RAW_FIELDS

CTL = "".join(chr(c) for c in range(0x21))
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_int(x):
    if INT_RE.fullmatch(x):
        v = int(x)
        if -2**31 <= v < 2**31:
            return v
    return None


def py_price(x):
    if DEC_RE.fullmatch(x):
        v = float(x)
        if math.isfinite(v):
            return v
    return None


def py_parse(value):
    """The rules, written out plainly: fields, reason, and derived flags."""
    parts = [p.strip(CTL) for p in value.rstrip(",").split(",")]
    if len(parts) < N_FIELDS:
        return parts, "short_record", None
    f = dict(zip(RAW_FIELDS, parts))
    mode, prov = py_int(f["RequestMode"]), py_int(f["ADPlatformProviderID"])
    order, creative, price = py_int(f["ADOrderID"]), py_int(f["ADCreativeID"]), py_price(f["WinPrice"])
    eligible = prov is not None and prov >= 100000 and f["ADOrderID"] != "" and f["ADCreativeID"] != ""
    billable = (prov is not None and prov >= 100000 and f["IsEffective"] == "1" and f["IsBilling"] == "1"
                and f["IsBid"] == "1" and order is not None and order > 200000
                and creative is not None and creative > 200000)
    compact = f["RequestDate"].replace("-", "").replace(" ", "")
    if f["RequestMode"] != "" and mode is None:
        reason = "bad_request_mode"
    elif f["ADPlatformProviderID"] != "" and prov is None:
        reason = "bad_provider_id"
    elif f["RequestDate"] != "" and len(compact) < 10:
        reason = "bad_request_date"
    elif eligible and order is None:
        reason = "bad_order_id"
    elif eligible and order is not None and order > 200000 and creative is None:
        reason = "bad_creative_id"
    elif billable and price is None:
        reason = "bad_win_price"
    else:
        reason = None
    derived = None
    if reason is None:
        eff = f["IsEffective"] == "1"
        derived = {
            "IsShow": int(mode == 2 and eff), "IsClick": int(mode == 3 and eff),
            "IndependentAudience": int(f["RequestMode"] == "2" and eff),
            "ReqDate": compact[:8] if f["RequestDate"] != "" else None,
            "ReqHour": compact[8:10] if f["RequestDate"] != "" else None,
            "cost": price / 1000 if billable else 0.0,
            "Payment": price / 1000 if billable and price > 0 else 0.0,
        }
    return parts[:N_FIELDS], reason, derived


BASE = ["s1", "102", "200001", "200001", "100000", "1.0", "key", "1", "2", "0", "0", "2015-09-11 09:05:00",
        "ip", "app", "demo", "u1", "phone", "1", "5.0", "2.0", "720", "1280", "0", "0", "prov", "city", "1",
        "isp", "1", "wifi", "1", "1", "1", "banner", "1", "1", "1", "dist", "1", "1", "600", "500", "1",
        "CNY", "1", "500"]
FRAGMENTS = ["", " ", "\t", "\r", "﻿", "　", " ", "0", "1", "2", "3", "02", "+2", "-1", "２",
             "2.0", "1e3", ".5", "5.", "NaN", "Infinity", "1e999", "x", "100000", "99999", "200000",
             "200001", "2147483648", "-500", "1000", "2015-09-11", "20150911235959", "2015-09-11 9:05:00",
             "2015-09-11T09:05:00", '"a,b"', ",", ",,"]
RULE_FIELDS = [1, 2, 3, 4, 8, 11, 15, 30, 31, 39, 41, 42, 45]

field_edit = st.tuples(st.sampled_from(RULE_FIELDS), st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=3))
line_strategy = st.tuples(st.lists(field_edit, max_size=4), st.integers(min_value=0, max_value=3),
                          st.sampled_from(["", ",", ",,", "\r", ",\r", " "]))


def build(edit):
    changes, drop, tail = edit
    fields = list(BASE)
    for pos, frags in changes:
        fields[pos] = "".join(frags)
    if drop:
        fields = fields[:-drop]
    return ",".join(fields) + tail


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_strategy, min_size=40, max_size=80))
def test_parse_matches_plain_rules(spark, edits):
    values = [build(e) for e in edits]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_path string, line_no bigint, value string")
    parsed = {r.line_no: r for r in parse_records(df, LINE_ID).collect()}
    derived = {r.line_no: r for r in derive(accepted(parse_records(df, LINE_ID))).collect()}
    assert len(parsed) == len(values)
    for i, v in enumerate(values):
        fields, reason, want = py_parse(v)
        got = parsed[i]
        assert got.reason == reason, (v, got.reason, reason)
        if reason != "short_record":
            assert [got[f] for f in RAW_FIELDS] == fields, v
        if want is None:
            assert i not in derived
        else:
            for k, w in want.items():
                assert derived[i][k] == w, (v, k, derived[i][k], w)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_strategy, min_size=40, max_size=80))
def test_fields_for_reports_equal_those_of_whole_records(spark, edits):
    values = [None, "", ",,", *map(build, edits)]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_path string, line_no bigint, value string")
    whole = {r.line_no: r for r in parse_records(df, LINE_ID).collect()}
    few = parse_for_reports(df, LINE_ID).collect()
    assert len(few) == len(values)
    for r in few:
        want = whole[r.line_no].asDict() | ({} if r.reason else {"value": None})
        assert r.asDict() == {k: want[k] for k in r.asDict()}, values[r.line_no]
