"""Monthly statements: what each advertiser owes per order, every delivered record once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import request_seconds, request_time
from ..functions.rules import billable
from ..operators.parse import accepted, parse_records
from ..operators.pricing import join_margins_in_force, margin_payment
from ..operators.report import money_sum
from ..schema import LINE_ID, RAW_FIELDS
from ..sources.margins import load_history
from ..sources.tables import read_table
from .restate import all_deliveries

# '2024-03-01 9:05:00' means nine o'clock
PADDED_HOUR = r"regexp_replace(RequestDate, '(^|[ T])([0-9]):', '$10$2:')"


def statement(lines: DataFrame, margin_docs: DataFrame) -> DataFrame:
    """Per advertiser, order and month: billed records, their amount, and what repeated deliveries would have added.

    ``lines`` are (file_path, line_no, value).  Billable records that agree in all
    46 fields are one.  Each is priced with the margins in force when it was
    requested, or with none if its time can't be read; ``undefined`` counts those
    whose price a zero divisor leaves undefined.
    """
    records = accepted(parse_records(lines, LINE_ID)).where(billable())
    record = F.sha2(F.concat_ws(",", *RAW_FIELDS), 256).alias("record")  # fields hold no commas
    once = records.groupBy(record).agg(F.count("*").alias("copies"), *[
        F.first(c).alias(c) for c in ("AdvertisersID", "ADOrderID", "RequestDate", "_price")])
    timed = once.withColumn("_time", F.expr(request_time(f"({PADDED_HOUR})"))).selectExpr(
        "*", f"timestamp_seconds({request_seconds('_time')}) AS _at", "true AS _billable")
    priced = join_margins_in_force(timed, load_history(lines.sparkSession, margin_docs), "_at").withColumn(
        "Payment", F.expr(f"CAST({margin_payment('_has_margins')} AS DOUBLE)"))
    return priced.groupBy("AdvertisersID", "ADOrderID", F.left("_time", F.lit(6)).alias("month")).agg(
        F.count("*").alias("records"), money_sum(F.col("Payment")).alias("amount"),
        money_sum(F.expr("(copies - 1) * Payment")).alias("repeats"),
        F.count(F.when(F.col("Payment").isNull(), 1)).alias("undefined"))


def advertiser_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statement of all months over all log files and messages."""
    return statement(all_deliveries(spark, tables_dir), read_table(spark, tables_dir, "margin_docs"))
