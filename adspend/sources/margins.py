"""Advertiser margin snapshots: validation and the margin table of one snapshot.

A snapshot body is a JSON object from advertiser id to margin.  Bodies are
parsed with Spark's VARIANT type, which keeps each member's JSON type, so
a margin written as a string (``"0.3"``) is told apart from a number.  A
repeated member name keeps its last value.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# schema_of_variant names of JSON numbers.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# A snapshot with more members than this is joined without a broadcast.
BROADCAST_MAX_MEMBERS = 1_000_000

OK, FETCH_FAILED, NOT_OBJECT, BAD_MARGIN = "ok", "fetch_failed", "not_object", "bad_margin"


class BadMarginError(ValueError):
    """A snapshot holds a margin that is not a JSON number."""


def _allow_repeated_names(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parsed(docs: DataFrame) -> DataFrame:
    fetched = "(status IS NOT NULL AND status = 200 AND body IS NOT NULL)"
    return docs.selectExpr(
        "*", f"{fetched} AS _fetched",
        f"CASE WHEN {fetched} THEN try_parse_json(concat('[', body, ',\"end\"]')) END AS _a").selectExpr(
        # the body must be one JSON value: the parser alone would ignore text after it
        "*", "CASE WHEN to_json(variant_get(_a, '$[1]', 'variant')) = '\"end\"' "
        "AND variant_get(_a, '$[2]', 'variant') IS NULL THEN variant_get(_a, '$[0]', 'variant') END AS _v").selectExpr(
        "*", "coalesce(startswith(schema_of_variant(_v), 'OBJECT<'), false) AS _is_object").selectExpr(
        "*", "CASE WHEN _is_object THEN variant_get(_v, '$', 'map<string,variant>') END AS _members")


def snapshot_states(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every snapshot classified as ok, fetch_failed, not_object or bad_margin.

    ``entries`` counts the members of object bodies, else NULL.
    """
    _allow_repeated_names(spark)
    bad = f"exists(map_values(_members), x -> NOT coalesce(schema_of_variant(x) RLIKE '{NUMBER_TYPES}', false))"
    return _parsed(docs).selectExpr(
        "snapshot_id", "fetched_at",
        f"CASE WHEN NOT _fetched THEN '{FETCH_FAILED}' WHEN NOT _is_object THEN '{NOT_OBJECT}' "
        f"WHEN {bad} THEN '{BAD_MARGIN}' ELSE '{OK}' END AS state",
        "CAST(CASE WHEN _is_object THEN size(_members) END AS BIGINT) AS entries")


def default_snapshot(docs: DataFrame) -> DataFrame:
    """The latest fetched snapshot (then the largest id) with status 200 and a body."""
    return (docs.where("status = 200 AND body IS NOT NULL")
            .orderBy(F.col("fetched_at").desc(), F.col("snapshot_id").desc()).limit(1))


@dataclass
class MarginSnapshot:
    """One snapshot as a table of (snapshot_id, AdvertisersID, margin).

    ``is_object`` is False when the body means 'no margins' (not a JSON
    object); the table is then empty, which differs from an object with
    no members, where every advertiser is absent.
    """
    snapshot_id: int | None
    is_object: bool
    entries: int
    table: DataFrame


def load_snapshot(spark: SparkSession, docs: DataFrame, snapshot_id: int | None = None) -> MarginSnapshot:
    """Validate one snapshot and return its margin table.

    Fails with :class:`BadMarginError` before any output when a member is
    not a JSON number.  Only the one snapshot's state reaches the driver.
    """
    _allow_repeated_names(spark)
    chosen = default_snapshot(docs) if snapshot_id is None else docs.where(F.col("snapshot_id") == snapshot_id)
    states = snapshot_states(spark, chosen).collect()
    empty = spark.createDataFrame([], "snapshot_id bigint, AdvertisersID string, margin double")
    if not states:
        return MarginSnapshot(snapshot_id, False, 0, empty)
    st = states[0]
    if st.state == BAD_MARGIN:
        raise BadMarginError(f"margin snapshot {st.snapshot_id} holds a margin that is not a number")
    if st.state != OK:
        return MarginSnapshot(st.snapshot_id, False, 0, empty)
    table = (_parsed(chosen).select("snapshot_id", F.explode("_members").alias("AdvertisersID", "_m"))
             .selectExpr("CAST(snapshot_id AS BIGINT) AS snapshot_id", "AdvertisersID",
                         "variant_get(_m, '$', 'double') AS margin"))
    return MarginSnapshot(st.snapshot_id, True, int(st.entries or 0), table)


@dataclass
class MarginHistory:
    """All usable snapshots and when each was in force.

    ``periods`` has a row per snapshot and day: day, since, until (null for the
    latest), snapshot_id and is_object.  ``margins`` has snapshot_id,
    AdvertisersID and margin.  The latest snapshot holds for all days after
    ``last_day``, the one on which it was fetched.
    """
    periods: DataFrame
    margins: DataFrame
    snapshots: int
    members: int
    last_day: dt.date | None


def load_history(spark: SparkSession, docs: DataFrame) -> MarginHistory:
    """The history of margins in fetched snapshots.

    A snapshot is in force from ``fetched_at`` until the next one; a failed fetch
    or a bad margin leaves the one before in force.  Of snapshots fetched at the
    same time the one with the largest id counts.
    """
    states = snapshot_states(spark, docs).where(F.col("state").isin(OK, NOT_OBJECT))
    order = Window.orderBy("fetched_at", "snapshot_id")  # one row per snapshot
    periods = states.select(
        "snapshot_id", (F.col("state") == OK).alias("is_object"), F.coalesce("entries", F.lit(0)).alias("entries"),
        F.col("fetched_at").alias("since"), F.lead("fetched_at").over(order).alias("until"))
    count, members, last_day = periods.agg(F.count("*"), F.sum("entries"), F.max(F.to_date("since"))).first()
    days = F.explode(F.expr("sequence(to_date(since), to_date(coalesce(until, since)))"))
    margins = (_parsed(docs).join(states.where(F.col("state") == OK).select("snapshot_id"), "snapshot_id", "left_semi")
               .select("snapshot_id", F.explode("_members").alias("AdvertisersID", "_m"))
               .selectExpr("snapshot_id", "AdvertisersID", "variant_get(_m, '$', 'double') AS margin"))
    return MarginHistory(periods.select(days.alias("day"), "since", "until", "snapshot_id", "is_object"), margins,
                         count, members or 0, last_day)
