"""Documents kept by id, and margins in force over time, on small made-up rows."""

import datetime as dt
from adspend.schema import DOCUMENT_SUMS, REPORT_KEY
from adspend.operators.pricing import join_margins_in_force
from adspend.sources.margins import load_history

T0 = dt.datetime(2024, 3, 1)


def document(own_id, batch, hour, shows, minutes):
    return (own_id, "1", "2", "", "20240301", hour, *[shows] * 4, 0.5, 0.5, shows, shows, batch, T0 + dt.timedelta(minutes=minutes))


DOCS = ("_id string, " + ", ".join(f"{k} string" for k in REPORT_KEY) + ", "
        + ", ".join(f"{s} {'double' if s in ('PaymentSum', 'costSum') else 'bigint'}" for s in DOCUMENT_SUMS)
        + ", batch_id bigint, inserted_at timestamp")


def test_margins_follow_the_latest_usable_snapshot(spark):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    docs = spark.createDataFrame([
        (1, at(0), 200, '{"a": 0.1}'), (2, at(10), 502, "error"), (3, at(20), 200, '{"a": "bad"}'),
        (4, at(80), 200, '{"a": 0.2, "b": 0.3}'), (5, at(80), 200, '{"a": 0.4}'), (6, at(90), 200, "[]")],
        "snapshot_id bigint, fetched_at timestamp, status int, body string")
    hours = {-1: (False, None), 0: (True, 0.1), 25: (True, 0.1), 79: (True, 0.1), 80: (True, 0.4), 89: (True, 0.4),
             90: (False, None), 900: (False, None)}
    records = spark.createDataFrame([(h, "a", at(h)) for h in hours] + [(81, "b", at(81))], "h int, AdvertisersID string, arrived timestamp")
    got = {r.h: (r._has_margins, r.margin) for r in join_margins_in_force(records, load_history(spark, docs), "arrived").collect()}
    assert got == {**hours, 81: (True, None)}
    none = load_history(spark, docs.limit(0))
    assert join_margins_in_force(records, none, "arrived").where("_has_margins OR margin IS NOT NULL").count() == 0
