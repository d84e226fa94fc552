"""Hourly reports over the log and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import report as rep
from ..operators.audience import FIRST_SEEN_ORDER
from ..operators.users import attribute_clicks, reach_by_frequency
from ..schema import DOCUMENT_SUMS, REPORT_MEASURES, REPORT_SUMS
from ..sources.tables import read_table, registry
from .records import derived_records


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report: all files as one batch, empty registry, no margins."""
    return rep.report_with_new_audiences(derived_records(spark, tables_dir))


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report without its new-audience sums, so records are never grouped by user."""
    measures = [(out, source) for out, source in REPORT_MEASURES if out in DOCUMENT_SUMS]
    return rep.hourly_report(derived_records(spark, tables_dir), measures=measures)


def hourly_report_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report where only impressions (clicks) make new impression (click) audiences."""
    return rep.report_with_new_audiences(derived_records(spark, tables_dir), gated=True)


def report_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file reported as its own batch, files taken in path order.

    Carrying first-seen keys from file to file means a key is new in the
    first file (by path) that holds it, on its first record there; that is
    the first record by (file_path, ReqDate, ReqHour, RequestDate,
    SessionID, line_no), so one aggregation finds it for all files at once.
    """
    order = ["file_path", *[c for c in FIRST_SEEN_ORDER if c != "file_path"]]
    return rep.report_with_new_audiences(derived_records(spark, tables_dir),
                                         extra_keys=["file_path"], order=order)


def creative_hourly_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.creative_ctr(hourly_totals(spark, tables_dir))


def bid_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.bid_win_rate(hourly_totals(spark, tables_dir))


def daily_advertiser_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.resum(hourly_report(spark, tables_dir), ["AdvertisersID", "ReqDate"], REPORT_SUMS)


def top_creatives_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_creatives_by_spend(hourly_totals(spark, tables_dir), k=3)


def provider_daily_auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction volume, wins and media cost per platform provider and day."""
    return derived_records(spark, tables_dir).groupBy("ADPlatformProviderID", "ReqDate").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("IsTakeBid").cast("bigint").alias("bids"),
        F.sum("IsSuccessBid").cast("bigint").alias("wins"),
        rep.money_sum(F.col("cost")).alias("costSum"))


def report_documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly report rows rendered as JSON documents with the 13 stored members."""
    return rep.report_documents(hourly_totals(spark, tables_dir))


def report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored delta documents re-summed into one total per report key."""
    return rep.stored_totals(read_table(spark, tables_dir, "report_docs"))


def report_documents_by_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Stored documents by batch, marking those that a replay of their batch replaced."""
    return rep.documents_of_batches(read_table(spark, tables_dir, "report_docs"), batch_id)


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click's latest earlier impression of the same creative to the same user."""
    return attribute_clicks(derived_records(spark, tables_dir))


def reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per order and number of impressions, with their clicks."""
    return reach_by_frequency(derived_records(spark, tables_dir))


def duplicate_report_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report keys stored twice for one batch: the trace of a batch written again."""
    return rep.duplicate_documents(read_table(spark, tables_dir, "report_docs"))


def hourly_report_with_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report with new audiences checked against the audience registry.

    A key the registry holds in a namespace is not new there, as in a
    production batch that continues earlier ones.
    """
    return rep.report_with_new_audiences(derived_records(spark, tables_dir), registry(spark, tables_dir))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report totals against totals recomputed from the whole log, per report key.

    Shows which report keys the store lacks, which it holds without log
    records, and by how much each sum differs where both have the key.
    """
    stored = rep.stored_totals(read_table(spark, tables_dir, "report_docs"))
    return rep.reconcile(stored, hourly_totals(spark, tables_dir))
