"""Very large prices, retries after a stop, and inputs that have gone."""

import uuid

import pytest
from pyspark.sql import functions as F

from adspend.functions.text import to_int
from adspend.plans import audiences
from adspend.session import fresh_run_dir
from adspend.sources.margins import snapshot_states
from adspend.sources.tables import registry


def test_appending_the_same_batch_again_replaces_it(spark, sf0001):
    store = fresh_run_dir(spark, "append")
    first = audiences.audience_registry_append(spark, sf0001, store).count()
    assert first > 0 and audiences.audience_registry_append(spark, sf0001, store).count() == first


def test_numbers_and_margin_objects_end_where_the_text_ends(spark):
    bodies = ['{"1": 0.2}', '{"1": 0.2} trailing', '{"1": 0.2}{"2": 0.1}', '{"1": 0.2},"end"', "{}", "[1]"]
    docs = spark.createDataFrame([(i, None, 200, b) for i, b in enumerate(bodies)],
                                 "snapshot_id bigint, fetched_at timestamp, status int, body string")
    states = {r.snapshot_id: r.state for r in snapshot_states(spark, docs).collect()}
    assert [states[i] == "ok" for i in range(6)] == [True, False, False, False, True, False]
    numbers = spark.createDataFrame([("2",), ("2\u2028",), ("2\x85",), ("2\n",)], "t string").select(F.expr(to_int("t")).alias("n"))
    assert [r.n for r in numbers.collect()] == [2, None, None, None]
