"""Hourly reports, their roll-ups and report documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..schema import (AUDIENCE_KEY, DOCUMENT_COLUMNS, DOCUMENT_SUMS, MONEY_SUMS, REPORT_KEY,
                      REPORT_MEASURES)
from .audience import FIRST_SEEN_ORDER, first_struct_aggs, order_struct, registry_membership


def money_sum(c: Column) -> Column:
    """The sum of an amount as a double, so that no accepted price is too large or too small for it."""
    return F.sum(c.cast("double"))


def measure_sum(out: str, source: str) -> Column:
    c = F.col(source)
    return (money_sum(c) if out in MONEY_SUMS else F.sum(c).cast("bigint")).alias(out)


def hourly_report(enriched: DataFrame, keys: list[str] = REPORT_KEY,
                  measures: list[tuple[str, str]] = REPORT_MEASURES) -> DataFrame:
    """Sums per advertiser, order, creative, day and hour (plus any extra keys).

    A NULL bucket is a group of its own; the audience sums count events.
    """
    return enriched.groupBy(*keys).agg(*[measure_sum(o, s) for o, s in measures])


def report_with_new_audiences(derived: DataFrame, registry: DataFrame | None = None, *,
                              gated: bool = False, extra_keys: list[str] = (),
                              order: list[str] = FIRST_SEEN_ORDER) -> DataFrame:
    """The hourly report with first-seen audience sums, without flagging rows.

    ``derived`` are accepted records with the derived columns but no
    first-seen flags; ``extra_keys`` (such as ``file_path``) lead the
    report key.  Where ``derived`` is cached, :func:`report_with_firsts` is
    cheaper, as it reads the records twice but moves fewer of them.

    Plan: records are combined map-side to one row per audience key and
    report group, so a hot key is pre-aggregated before any exchange.  Where
    ``order`` starts with the columns that tell a key's rows apart, they also
    tell which row holds its first record; otherwise each row carries its first
    record's ordering struct, which costs a sort-based aggregate.  Registry flags join those
    rows by audience key; a window over the same partitioning marks the
    row holding each key's first record (a key has one row per hour and
    report group, never one per record); the rows are then summed to the
    report key.  One scan, and no full-width record is shuffled.
    """
    keys = [*extra_keys, *REPORT_KEY]
    fine_key = list(dict.fromkeys([*extra_keys, *AUDIENCE_KEY, "ReqDate", "ReqHour"]))
    sums8 = [(o, s) for o, s in REPORT_MEASURES if s not in ("NewAudience", "NewclickAudience")]
    sums = [(money_sum(F.col(s)) if o in MONEY_SUMS else F.sum(s)).alias(o) for o, s in sums8]
    group = [*extra_keys, "ReqDate", "ReqHour"]
    if set(order[:len(group)]) == set(group):
        first = order_struct(order[:len(group)], [])
        shown, clicked = (F.when(F.col(c) > 0, first) if gated else first for c in ("IsShowSum", "IsClickSum"))
        fine = derived.groupBy(*fine_key).agg(*sums).withColumns({"w_show": shown, "w_click": clicked})
    else:
        fine = derived.groupBy(*fine_key).agg(*sums, *first_struct_aggs(order, [], gated))
        if not gated:
            fine = fine.withColumn("w_click", F.col("w_show"))
    seen_show = seen_click = F.lit(False)
    if registry is not None:
        fine = fine.join(registry_membership(registry), AUDIENCE_KEY, "left")
        seen_show = F.coalesce(F.col("seen_show"), F.lit(False))
        seen_click = F.coalesce(F.col("seen_click"), F.lit(False))
    by_key = Window.partitionBy(*AUDIENCE_KEY)
    first_show = F.col("w_show").isNotNull() & (F.col("w_show") == F.min("w_show").over(by_key)) & ~seen_show
    first_click = F.col("w_click").isNotNull() & (F.col("w_click") == F.min("w_click").over(by_key)) & ~seen_click
    flagged = fine.withColumns({"_new_show": first_show.cast("int"), "_new_click": first_click.cast("int")})
    return flagged.groupBy(*keys).agg(
        *[(F.sum(o).cast("double") if o in MONEY_SUMS else F.sum(o).cast("bigint")).alias(o)
          for o, _ in sums8],
        F.sum("_new_show").cast("bigint").alias("NewAudienceSum"),
        F.sum("_new_click").cast("bigint").alias("NewclickAudienceSum"))


def report_with_firsts(derived: DataFrame, firsts: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """The hourly report with first-seen audience sums taken from ``firsts``.

    Those are the new keys of the same records by :func:`~.audience.first_groups`,
    grouped by ``extra_keys``, day and hour.  Each counts as one more row of its
    report group, so no sum has to be kept per audience key.
    """
    keys, new = [*extra_keys, *REPORT_KEY], ["NewAudience", "NewclickAudience"]
    events = derived.select(*keys, *[s for _, s in REPORT_MEASURES if s not in new], *[F.lit(0).alias(c) for c in new])
    return hourly_report(events.unionByName(firsts.select(*keys, *new), allowMissingColumns=True), keys)


def resum(report: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Re-sum report rows (deltas or finer groups) to coarser keys."""
    aggs = [(money_sum(F.col(s)) if s in MONEY_SUMS else F.sum(s).cast("bigint")).alias(s) for s in sums]
    return report.groupBy(*keys).agg(*aggs)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def creative_ctr(report: DataFrame) -> DataFrame:
    return report.select(*REPORT_KEY, "IsShowSum", "IsClickSum",
                         safe_ratio(F.col("IsClickSum"), F.col("IsShowSum")).alias("ctr"))


def bid_win_rate(report: DataFrame) -> DataFrame:
    daily = report.groupBy("AdvertisersID", "ReqDate").agg(
        F.sum("IsTakeBidSum").cast("bigint").alias("bids"),
        F.sum("IsSuccessBidSum").cast("bigint").alias("wins"))
    return daily.withColumn("win_rate", safe_ratio(F.col("wins"), F.col("bids")))


def top_creatives_by_spend(report: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-spending creatives per advertiser and day.

    The window is partitioned by advertiser and day over per-creative day
    totals, which are already aggregated, so no partition holds raw rows.
    Spend is ranked to 8 decimals, so equal spend ties whatever the order
    in which it was summed.
    """
    daily = (report.where(F.col("ReqDate").isNotNull())
             .groupBy("AdvertisersID", "ReqDate", "ADOrderID", "ADCreativeID")
             .agg(money_sum(F.col("PaymentSum")).alias("PaymentSum")))
    w = Window.partitionBy("AdvertisersID", "ReqDate").orderBy(
        F.round("PaymentSum", 8).desc_nulls_last(), F.col("ADOrderID"), F.col("ADCreativeID"))
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("AdvertisersID", "ReqDate", F.col("rank").cast("int").alias("rank"),
                    "ADOrderID", "ADCreativeID", "PaymentSum"))


def document_json(report: DataFrame, columns: list[str] = DOCUMENT_COLUMNS) -> Column:
    """A report row as JSON text with the stored members in order; NULLs kept."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def report_documents(report: DataFrame, columns: list[str] = DOCUMENT_COLUMNS) -> DataFrame:
    return report.select(*REPORT_KEY, document_json(report, columns).alias("document"))


def stored_totals(docs: DataFrame) -> DataFrame:
    """One total per report key from stored delta documents.

    A batch's document counts once per report key: among repeats the one
    inserted last (then the largest ``_id``) counts.  Documents without a
    batch id all count.
    """
    batch_key = ["batch_id", *REPORT_KEY]
    latest = F.max(F.struct("inserted_at", "_id", *DOCUMENT_SUMS)).alias("d")
    tagged = (docs.where(F.col("batch_id").isNotNull())
              .groupBy(*batch_key).agg(latest)
              .select(*REPORT_KEY, *[F.col(f"d.{s}").alias(s) for s in DOCUMENT_SUMS]))
    untagged = docs.where(F.col("batch_id").isNull()).select(*REPORT_KEY, *DOCUMENT_SUMS)
    return resum(tagged.unionByName(untagged), REPORT_KEY, DOCUMENT_SUMS)


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Batch and report keys stored by two or more documents."""
    batch_key = ["batch_id", *REPORT_KEY]
    sums = F.struct(*DOCUMENT_SUMS)
    return (docs.where(F.col("batch_id").isNotNull())
            .groupBy(*batch_key)
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.min(sums).eqNullSafe(F.max(sums)).alias("identical"))
            .where(F.col("documents") >= 2))


def documents_of_batches(docs: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Stored documents of one batch, or of every batch, marked when a later write replaced them.

    A document is ``superseded`` when its batch stored the same report key
    again later (or at the same time under a larger ``_id``), so one document
    per batch and report key is not: the one that the totals count.
    Documents without a batch id belong to no batch.
    """
    wanted = F.col("batch_id").isNotNull() if batch_id is None else F.col("batch_id") == batch_id
    copies = Window.partitionBy("batch_id", *REPORT_KEY).orderBy(F.col("inserted_at").desc(), F.col("_id").desc())
    return docs.where(wanted).withColumn("superseded", F.row_number().over(copies) > 1)


def merge_totals(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a batch's deltas to keyed totals; keys match exactly, NULL matching NULL."""
    both = totals.select(*REPORT_KEY, *DOCUMENT_SUMS).unionByName(delta.select(*REPORT_KEY, *DOCUMENT_SUMS))
    return resum(both, REPORT_KEY, DOCUMENT_SUMS)


def reconcile(stored: DataFrame, computed: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per report key, computed minus stored for the eight sums, and a status.

    Both sides are tagged and unioned, then summed per key, so no join is
    needed and NULL keys match NULL.  Status: 'only_stored', 'only_log',
    'match' (every difference within ``tolerance``) or 'differs'.
    """
    def side(df: DataFrame, sign: int, tag: str) -> DataFrame:
        return df.select(*REPORT_KEY, *[(F.col(s).cast("double") * sign).alias(s) for s in DOCUMENT_SUMS],
                         F.lit(tag == "stored").alias("_in_stored"), F.lit(tag == "log").alias("_in_log"))
    both = side(stored, -1, "stored").unionByName(side(computed, 1, "log"))
    summed = both.groupBy(*REPORT_KEY).agg(
        *[(money_sum(F.col(s)) if s in MONEY_SUMS else F.sum(s).cast("bigint")).alias(f"{s}_diff")
          for s in DOCUMENT_SUMS],
        F.bool_or("_in_stored").alias("_in_stored"), F.bool_or("_in_log").alias("_in_log"))
    same = F.lit(True)
    for s in DOCUMENT_SUMS:
        same = same & (F.abs(F.col(f"{s}_diff")) <= tolerance)
    status = (F.when(~F.col("_in_log"), "only_stored").when(~F.col("_in_stored"), "only_log")
              .when(same, "match").otherwise("differs"))
    return summed.select(*REPORT_KEY, status.alias("status"), *[f"{s}_diff" for s in DOCUMENT_SUMS])
