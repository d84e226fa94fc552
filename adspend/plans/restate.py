"""Restate the reports of whole days from logs and messages, each delivered record once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import derive
from ..operators.parse import accepted, parse_records
from ..operators.report import hourly_report, stored_totals
from ..schema import DOCUMENT_SUMS, LINE_ID, RAW_FIELDS, REPORT_KEY, REPORT_MEASURES
from ..session import fresh_run_dir
from ..sinks.documents import DOCUMENT_TYPES
from ..sinks.tables import read_batches, write_batch_partitions
from ..sources.messages import decode_messages
from ..sources.tables import log_lines, read_table, spread

TOTALS_SCHEMA = ", ".join(f"{c} {DOCUMENT_TYPES[c]}" for c in [*REPORT_KEY, *DOCUMENT_SUMS]) + ", version bigint"
RANGES_SCHEMA = "first_day string, last_day string, version bigint"


def all_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all log files and the texts of all messages, as (file_path, line_no, value)."""
    messages = decode_messages(spread(read_table(spark, tables_dir, "ad_messages"))).selectExpr(
        "concat(topic, '/', partition) AS file_path", "offset AS line_no", "value")
    return spread(log_lines(spark, tables_dir)).select(*LINE_ID, "value").unionByName(messages)


def delivered_once(lines: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The hourly report over the records of some days, however often and whichever way they came.

    Records that agree in all 46 fields are one; what reports read of them agrees too.
    """
    sums = [m for m in REPORT_MEASURES if m[0] in DOCUMENT_SUMS]
    records = derive(accepted(parse_records(lines, LINE_ID))).where(F.col("ReqDate").between(first_day, last_day))
    record = F.sha2(F.concat_ws(",", *RAW_FIELDS), 256).alias("record")  # fields hold no commas
    once = records.groupBy(record).agg(*[F.first(c).alias(c) for c in [*REPORT_KEY, *(source for _, source in sums)]])
    return hourly_report(once, measures=sums)


def _replaced(ranges: list, version: Column) -> Column:
    """Whether a day was restated after ``version``."""
    later = F.lit(False)
    for r in ranges:
        later = later | (F.col("ReqDate").between(r.first_day, r.last_day) & (version < r.version))
    return F.coalesce(later, F.lit(False))


def restate(spark: SparkSession, report: DataFrame, root: str, first_day: str, last_day: str) -> None:
    """Let ``report`` replace what the store holds for the days from ``first_day`` to ``last_day``.

    The days count as restated once their range is entered, which comes last; a
    run that stopped before is written over by the next.
    """
    version = 1 + (read_batches(spark, f"{root}/ranges", RANGES_SCHEMA).agg(F.max("version")).first()[0] or 0)
    report.select(*REPORT_KEY, *DOCUMENT_SUMS).write.mode("overwrite").parquet(f"{root}/restated/version={version}")
    write_batch_partitions(spark.createDataFrame([(first_day, last_day, version)], RANGES_SCHEMA), f"{root}/ranges",
                           partition_col="version")


def read_restated(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """The totals of ``stored`` with the restated days in place of their own; ``restated`` tells them apart."""
    ranges = read_batches(spark, f"{root}/ranges", RANGES_SCHEMA).collect()  # one row per restatement
    committed = [r.version for r in ranges]
    new = read_batches(spark, f"{root}/restated", TOTALS_SCHEMA).where(F.col("version").isin(committed))
    return (stored.where(~_replaced(ranges, F.lit(0))).withColumn("restated", F.lit(False))
            .unionByName(new.where(~_replaced(ranges, F.col("version"))).drop("version").withColumn("restated", F.lit(True))))


def restate_report_days(spark: SparkSession, tables_dir: str, first_day: str = "20240301", last_day: str = "20240331",
                        root: str | None = None) -> DataFrame:
    """Report totals, those of the given days computed anew from all log files and messages."""
    root = root or fresh_run_dir(spark, "restated")
    restate(spark, delivered_once(all_deliveries(spark, tables_dir), first_day, last_day), root, first_day, last_day)
    return read_restated(spark, stored_totals(read_table(spark, tables_dir, "report_docs")), root)
