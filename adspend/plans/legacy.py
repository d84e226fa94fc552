"""Move the audiences of the old key-value store, which kept only key strings, to a registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import CLICK_PREFIX, SHOW_PREFIX
from ..operators.registry import AudienceRegistry
from ..schema import AUDIENCE_KEY, CLICK, SHOW
from ..session import fresh_run_dir
from ..sources.tables import read_table, registry
from .records import accepted_records

CAMPAIGN = AUDIENCE_KEY[:3]


def read_key_strings(keys: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Take key strings (row_key) apart by the known ``campaigns`` (three ids each).

    Returns one row per string with its number of ``readings``, and the kind, ids
    and user where there is exactly one.  A string starts with a kind and three
    ids, so its beginnings of the lengths that occur are looked up among those
    of all campaigns; nothing is compared with every campaign.
    """
    named = campaigns.select(*CAMPAIGN).where(" AND ".join(f"{c} <> ''" for c in CAMPAIGN)).distinct().select(
        F.explode(F.expr(f"map('{SHOW}', '{SHOW_PREFIX}', '{CLICK}', '{CLICK_PREFIX}')")).alias("kind", "_prefix"), *CAMPAIGN)
    named = named.select(F.concat("_prefix", *CAMPAIGN).alias("beginning"), "kind", *CAMPAIGN)
    lengths = sorted(r[0] for r in named.select(F.length("beginning")).distinct().collect())  # a few numbers
    sizes = F.array(*map(F.lit, lengths)).cast("array<int>")
    begun = keys.select("row_key").distinct().withColumn("_size", F.explode_outer(
        F.filter(sizes, lambda n: n <= F.length("row_key")))).withColumn("beginning", F.expr("left(row_key, _size)"))
    found = begun.join(named, "beginning", "left").groupBy("row_key").agg(
        F.count("kind").alias("readings"),
        F.min(F.when(F.col("kind").isNotNull(), F.struct("kind", *CAMPAIGN, F.expr("substring(row_key, _size + 1)").alias("Uuid")))).alias("r"))
    only = F.when(F.col("readings") == 1, F.col("r"))
    return found.select("row_key", "readings", *(only.getField(c).alias(c) for c in ("kind", *AUDIENCE_KEY)))


def import_legacy_registry(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every key string of the old store with its readings; those with one start a new registry.

    Campaigns are those of stored reports and of the log.  Under ``root`` lie
    ``registry``, which later batches read and go on with, and ``unclear``, the
    strings that have no reading or several.
    """
    root = root or fresh_run_dir(spark, "legacy_registry")
    campaigns = read_table(spark, tables_dir, "report_docs").select(*CAMPAIGN).unionByName(
        accepted_records(spark, tables_dir).select(*CAMPAIGN))
    read_key_strings(registry(spark, tables_dir), campaigns).write.parquet(f"{root}/readings")
    readings = spark.read.parquet(f"{root}/readings")
    clear = readings.where("readings = 1").selectExpr(
        "kind", *AUDIENCE_KEY, "0L AS batch_id", "CAST(NULL AS TIMESTAMP) AS seen_at", "row_key")
    AudienceRegistry(spark, f"{root}/registry").adopt(clear)
    readings.where("readings <> 1").select("row_key", "readings").write.parquet(f"{root}/unclear")
    return readings
