"""Registry compaction: lookups stay the same, merges are committed whole, and jobs share a store."""

import random

import pytest
from pyspark.sql import functions as F

from adspend.operators import audience
from adspend.operators import registry as reg
from adspend.schema import AUDIENCE_KEY
from adspend.session import fresh_run_dir


def first_batches(rows):
    """The first batch of each key."""
    return {r[0]: r.first for r in rows.selectExpr("concat_ws('|', kind, AdvertisersID, Uuid) AS k", "batch_id")
            .groupBy("k").agg({"batch_id": "min"}).toDF("k", "first").collect()}


def batch(spark, batch_id, users):
    return spark.createDataFrame([(kind, "1", "2", "3", f"u{u}", batch_id) for u in users for kind in ("show", "click")],
                                 reg.REGISTRY_SCHEMA)


def test_lookups_are_the_same_after_levelled_merges(spark):
    rng = random.Random(1)
    store = reg.AudienceRegistry(spark, fresh_run_dir(spark, "registry"), merge_at=3)
    sizes = []
    for batch_id in range(1, 11):
        store.append(batch(spark, batch_id, rng.sample(range(60), 5)))
        store.compact()
        sizes.append(len(store.runs()))
        runs = store.runs()
        assert sum(1 for r in runs if r.level == 1) < 3 and sum(1 for r in runs if r.level == 2) < 3
    assert max(r.level for r in store.runs()) >= 2 and max(sizes) <= 5
    plain = store.written()
    for before in (None, 2, 8, 11):
        wanted = plain if before is None else plain.where(f"batch_id < {before}")
        assert first_batches(store.rows(before)) == first_batches(wanted)
    # every batch is in one run or later than all of them
    assert store.rows().count() < plain.count()


def test_a_merge_that_stops_half_way_changes_nothing(spark, monkeypatch):
    store = reg.AudienceRegistry(spark, fresh_run_dir(spark, "registry"), merge_at=2)
    for batch_id in (1, 2):
        store.append(batch(spark, batch_id, [1, batch_id]))
    before = first_batches(store.rows())

    def fail(*args, **kwargs):
        raise OSError("made-up failure before the merge is committed")

    monkeypatch.setattr(reg, "write_batch_partitions", fail)
    with pytest.raises(OSError):
        store.compact()
    monkeypatch.undo()
    assert store.runs() == [] and first_batches(store.rows()) == before
    assert store.compact() and len(store.runs()) == 1 and first_batches(store.rows()) == before


def test_lookups_of_a_hot_key_are_dealt_over_all_tasks(spark):
    records = spark.range(20_000).selectExpr(
        "'log' AS file_path", "id AS line_no", "'1' AS AdvertisersID", "'2' AS ADOrderID", "'3' AS ADCreativeID",
        "if(id % 2 = 0, '', concat('u', id % 5000)) AS Uuid")  # half of all records have no user
    held = batch(spark, 1, range(0, 5000, 3)).unionByName(batch(spark, 1, [0]).withColumn("Uuid", F.lit("")).where("kind = 'show'"))
    hot = audience.hot_keys(records)
    assert len(hot) == 1
    plain = audience.audience_lookup(records, held)
    dealt = audience.audience_lookup(records, held, hot=hot)
    assert dealt.exceptAll(plain).count() == plain.exceptAll(dealt).count() == 0
    assert dealt.where("seen_show AND NOT seen_click").count() == 10_000
    tasks = (audience.spread_hot_keys(records, hot).repartition(20, *AUDIENCE_KEY, "_spread")
             .groupBy(F.spark_partition_id()).count().toPandas()["count"])
    assert len(tasks) == 20 and tasks.max() < 1.5 * tasks.median()
