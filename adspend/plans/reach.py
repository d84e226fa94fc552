"""Which users campaigns and apps reach: what orders have in common, and where to buy media."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_run_dir
from .records import derived_records

ORDER = ["AdvertisersID", "ADOrderID"]


def shared_users(shown: DataFrame) -> DataFrame:
    """Every two orders that reached a user in common, with the users of each and of both.

    ``shown`` are impressions (AdvertisersID, ADOrderID, Uuid).  Users with the
    same orders are counted together before orders are paired, so a pair comes up
    once per set of orders, not once per user.
    """
    order = F.struct(*ORDER)
    sets = (shown.select(order.alias("o"), "Uuid").distinct().groupBy("Uuid").agg(F.array_sort(F.collect_set("o")).alias("orders"))
            .groupBy("orders").agg(F.count("*").alias("users")))
    totals = sets.select(F.explode("orders").alias("o"), "users").groupBy("o").agg(F.sum("users").alias("users"))
    first = sets.where("size(orders) > 1").select(F.posexplode("orders").alias("at", "o1"), "orders", "users")
    pairs = (first.select("o1", F.explode(F.expr("slice(orders, at + 2, size(orders))")).alias("o2"), "users")
             .groupBy("o1", "o2").agg(F.sum("users").alias("shared")))
    return (pairs.join(totals.select(F.col("o").alias("o1"), F.col("users").alias("users1")), "o1")
            .join(totals.select(F.col("o").alias("o2"), F.col("users").alias("users2")), "o2")
            .select(*[F.col(f"o{k}.{c}").alias(f"{c}{k}") for k in (1, 2) for c in ORDER], "users1", "users2", "shared"))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users that every two orders reached in common, over all log files."""
    return shared_users(derived_records(spark, tables_dir).where("IsShow = 1"))


def reach_plan(shown: DataFrame, folder: str, apps: int = 10) -> DataFrame:
    """Pick ``apps`` apps one after another, each time the one that adds most users not yet reached.

    ``shown`` are impressions (AppID, Uuid); ties go to the smaller AppID.  Users
    who use the same apps are one row with a count, written to ``folder`` once;
    each pick is one aggregation over the rows that no picked app reaches.
    Picking ends early when no app adds a user.
    """
    spark = shown.sparkSession
    (shown.where("AppID <> ''").groupBy("Uuid").agg(F.array_sort(F.collect_set("AppID")).alias("apps"))
     .groupBy("apps").agg(F.count("*").alias("users")).write.parquet(folder))
    sets = spark.read.parquet(folder)

    def users(left: DataFrame) -> DataFrame:
        return left.select(F.explode("apps").alias("AppID"), "users").groupBy("AppID").agg(F.sum("users").alias("n"))

    picked, plan, reached = [], [], 0
    while len(picked) < apps:
        left = sets.where(~F.arrays_overlap("apps", F.array(*map(F.lit, picked)))) if picked else sets
        best = users(left).orderBy(F.desc("n"), "AppID").first()
        if best is None:
            break
        picked.append(best.AppID)
        reached += best.n
        plan.append((len(picked), best.AppID, best.n, reached))
    rows = spark.createDataFrame(plan, "rank int, AppID string, new_users bigint, reached bigint")
    return rows.join(users(sets), "AppID").select("rank", "AppID", F.col("n").alias("users"), "new_users", "reached")


def media_reach_plan(spark: SparkSession, tables_dir: str, apps: int = 10) -> DataFrame:
    """The apps that together reach most users, in the order to buy them, over all log files."""
    shown = derived_records(spark, tables_dir).where("IsShow = 1").select("AppID", "Uuid")
    return reach_plan(shown, fresh_run_dir(spark, "reach_plan"), apps)
