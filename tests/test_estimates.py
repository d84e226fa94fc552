"""Estimating jobs stay within their stated error of a brute-force count."""

import math
import os

from pyspark.sql import functions as F

from adspend.plans import audiences, records


def test_distinct_audience_within_five_percent(spark):
    tables = os.environ["TEST_DATA_DIR"] + "/sf0.1"  # many small groups
    est = {(r.AdvertisersID, r.ReqDate): r.users for r in audiences.approx_distinct_audience(spark, tables).collect()}
    exact_df = (records.derived_records(spark, tables).where("IsShow = 1")
                .groupBy("AdvertisersID", "ReqDate").agg(F.countDistinct("Uuid").alias("n")))
    exact = {(r.AdvertisersID, r.ReqDate): r.n for r in exact_df.collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_quantiles_within_one_percent_rank(spark, sf001):
    got = {r.AdvertisersID: r for r in audiences.win_price_quantiles(spark, sf001).collect()}
    costs = {}
    for r in records.accepted_records(spark, sf001).where(
            "_prov_i >= 100000 AND IsEffective = '1' AND IsBilling = '1' AND IsBid = '1' "
            "AND _order_i > 200000 AND _creative_i > 200000 AND _price > 0 AND AdvertisersID <> ''"
    ).select("AdvertisersID", (F.col("_price") / 1000).alias("c")).collect():
        costs.setdefault(r.AdvertisersID, []).append(r.c)
    assert got.keys() == costs.keys()
    for adv, values in costs.items():
        values.sort()
        n = len(values)
        assert got[adv].records == n
        for q, est in [(0.5, got[adv].p50), (0.9, got[adv].p90), (0.99, got[adv].p99)]:
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (adv, q, est)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (adv, q, est)
