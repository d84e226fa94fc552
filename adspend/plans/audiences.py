"""First-seen audiences, registry lookups and registry maintenance over the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import rules
from ..functions.keys import SKETCH_LG_K, SKETCH_VALUE
from ..operators import audience as aud
from ..operators.parse import accepted, parse_records
from ..operators.registry import AudienceRegistry
from ..schema import AUDIENCE_KEY, CLICK, LINE_ID, REGISTRY_COLUMNS, SHOW
from ..session import fresh_run_dir
from ..sources.tables import log_lines, registry, spread
from .records import accepted_records, derived_records


def _flags(spark, tables_dir, gated):
    return aud.with_first_seen(derived_records(spark, tables_dir), registry(spark, tables_dir), gated=gated)


def new_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 on the first record of each key the registry lacks under 'show'."""
    return _flags(spark, tables_dir, False).select(*LINE_ID, "NewAudience")


def new_click_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 on the first record of each key the registry lacks under 'click'."""
    return _flags(spark, tables_dir, False).select(*LINE_ID, "NewclickAudience")


def new_audience_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 on the first impression of each key the registry lacks under 'show'."""
    return _flags(spark, tables_dir, True).select(*LINE_ID, "NewAudience")


def new_click_audience_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 on the first click of each key the registry lacks under 'click'."""
    return _flags(spark, tables_dir, True).select(*LINE_ID, "NewclickAudience")


def audience_unseen(spark: SparkSession, tables_dir: str, sample: float = 0.01) -> DataFrame:
    """Whether each record's key is already in the registry, per namespace.

    A ``sample`` of the lines shows which keys are hot, to deal their records evenly.
    """
    some = parse_records(log_lines(spark, tables_dir).sample(sample, seed=1), LINE_ID)
    return aud.audience_lookup(accepted_records(spark, tables_dir), registry(spark, tables_dir),
                               hot=aud.hot_keys(accepted(some)))


def registry_compact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The registry compacted to one row per namespace and key, in a folder that jobs go on with.

    Later batches that write to the folder look keys up in the compacted form;
    the raw registry is left as it is.
    """
    store = AudienceRegistry(spark, out_dir or fresh_run_dir(spark, "registry_compact"))
    return store.adopt(registry(spark, tables_dir))


def largest_batch(rows: DataFrame) -> int:
    """The largest batch id among registry rows, 0 without any."""
    return rows.agg(F.max("batch_id")).first()[0] or 0


def audience_registry_append(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the batch's unseen keys to the registry as batch 1 + the largest batch id.

    Returns the rows appended, read back from the written partition.
    """
    store = store_dir or fresh_run_dir(spark, "registry")
    base = registry(spark, tables_dir)
    reg = AudienceRegistry(spark, store, base)
    batch = largest_batch(base) + 1  # not counting the store, so a second run replaces this batch
    new_rows = aud.new_registry_rows(accepted_records(spark, tables_dir), reg.rows(before_batch=batch), batch)
    reg.append(new_rows)
    return reg.written().where(F.col("batch_id") == batch)


def audience_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy key strings shared by different audience keys."""
    seen = registry(spark, tables_dir).select("kind", *AUDIENCE_KEY)
    logged = aud.candidate_keys(accepted_records(spark, tables_dir))
    return aud.key_collisions(seen.unionByName(logged))


def audience_backfill_by_file(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the log file by file in path order and count the new keys of each file.

    Carrying the registry from file to file makes a key new in the first
    file (by path) that holds it, unless the starting registry has it; so
    one aggregation per namespace finds every file's new keys at once.
    Each file's new keys are appended to the registry under the file's
    position in path order after the largest batch id already recorded.
    """
    store = store_dir or fresh_run_dir(spark, "backfill_registry")
    base = registry(spark, tables_dir)
    reg = AudienceRegistry(spark, store, base)
    start = largest_batch(base)  # not counting the store, so a second run replaces the first
    lines = log_lines(spark, tables_dir)
    # One row per file: the global ordering window sees file names only.
    order = lines.select("file_path").distinct().select(
        "file_path", (F.row_number().over(Window.orderBy("file_path")) + start).cast("bigint").alias("batch_id"))
    first_file = accepted_records(spark, tables_dir).groupBy(*AUDIENCE_KEY).agg(F.min("file_path").alias("file_path"))
    cands = first_file.select(F.explode(F.array(F.lit(SHOW), F.lit(CLICK))).alias("kind"), *AUDIENCE_KEY, "file_path")
    new = cands.join(base.select("kind", *AUDIENCE_KEY), ["kind", *AUDIENCE_KEY], "left_anti")
    # A batch's rows meet before they are written; else every task would add a small file to every batch.
    reg.append(new.join(order, "file_path").select(*REGISTRY_COLUMNS).hint("rebalance", "batch_id"))
    counts = reg.written().groupBy("batch_id").agg(
        F.count(F.when(F.col("kind") == SHOW, 1)).alias("new_show"),
        F.count(F.when(F.col("kind") == CLICK, 1)).alias("new_click"))
    files = order.join(counts, "batch_id", "left").select("file_path", "new_show", "new_click")
    # A file without new keys is listed if it has an accepted record; only the lines of such files are parsed again.
    old = files.where("new_show + new_click IS NULL").select("file_path")
    rest = spread(lines).join(F.broadcast(old), "file_path", "left_semi")
    known = accepted(parse_records(rest, LINE_ID)).select("file_path").distinct()
    return files.where("new_show + new_click > 0").unionByName(
        known.select("file_path", F.lit(0).cast("bigint").alias("new_show"), F.lit(0).cast("bigint").alias("new_click")))


def approx_distinct_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users reached by impressions per advertiser and day.

    The sketches aggregate map-side and count small groups nearly exactly.
    """
    shown = derived_records(spark, tables_dir).where(F.col("IsShow") == 1)
    return shown.groupBy("AdvertisersID", "ReqDate").agg(
        F.expr(f"CAST(hll_sketch_estimate(hll_sketch_agg({SKETCH_VALUE}, {SKETCH_LG_K})) AS DOUBLE)").alias("users"))


def win_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of media cost per advertiser.

    The estimate's rank error is at most 1/``accuracy`` of the group size.
    """
    billed = accepted_records(spark, tables_dir).where(f"{rules.billable()} AND _price > 0 AND AdvertisersID <> ''")
    q = F.percentile_approx(F.expr(rules.price()), [0.5, 0.9, 0.99], accuracy)
    return billed.groupBy("AdvertisersID").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "AdvertisersID", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def registry_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry batch: rows written and keys it recorded first, per namespace."""
    reg = registry(spark, tables_dir)
    rows = reg.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    firsts = aud.compact_registry(reg).groupBy("batch_id").agg(
        F.count(F.when(F.col("kind") == SHOW, 1)).alias("new_show"),
        F.count(F.when(F.col("kind") == CLICK, 1)).alias("new_click"))
    return (rows.join(firsts, "batch_id", "left")
            .select("batch_id", "rows", F.coalesce("new_show", F.lit(0)).cast("bigint").alias("new_show"),
                    F.coalesce("new_click", F.lit(0)).cast("bigint").alias("new_click")))
