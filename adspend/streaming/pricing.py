"""Spend of a message stream, priced with the advertiser margins in force when each message arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.enrich import derive
from ..operators.parse import accepted, parse_records
from ..operators.pricing import join_margins_in_force, margin_payment
from ..operators.report import money_sum
from ..schema import REPORT_KEY
from ..sinks.tables import read_batches, write_batch_partitions
from ..sources.margins import load_history
from ..sources.messages import MESSAGE_ID

SPEND_SCHEMA = (", ".join(f"{c} string" for c in REPORT_KEY)
                + ", PaymentSum double, costSum double, undefined bigint, batch_id bigint")


def price_messages(records: DataFrame, margin_docs: DataFrame, at: str = "timestamp") -> DataFrame:
    """Accepted records with their derived columns, ``Payment`` by the margins in force at the time ``at``."""
    history = load_history(records.sparkSession, margin_docs)
    return derive(join_margins_in_force(records, history, at), payment=margin_payment("_has_margins"))


def spend(priced: DataFrame) -> DataFrame:
    """Spend and cost per report key, and the records whose spend a zero divisor leaves undefined."""
    return priced.groupBy(*REPORT_KEY).agg(
        money_sum(F.col("Payment")).alias("PaymentSum"), money_sum(F.col("cost")).alias("costSum"),
        F.count(F.when(F.col("Payment").isNull(), 1)).alias("undefined"))


def start_pricing_stream(spark: SparkSession, records: DataFrame, margin_docs: Callable[[], DataFrame], out: str, *,
                         available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Append the spend per report key of each micro-batch of messages to ``out``.

    ``margin_docs`` reads the fetched snapshots anew for every micro-batch, so
    prices follow margins while the stream runs.  A message's own arrival time
    decides, so it is priced alike in whatever micro-batch it comes.  ``out``
    holds the progress too; a replayed micro-batch replaces its rows.
    """
    def each_batch(messages: DataFrame, epoch_id: int) -> None:
        parsed = parse_records(messages, [*MESSAGE_ID, "timestamp"])
        delta = spend(price_messages(accepted(parsed), margin_docs()))
        write_batch_partitions(delta.withColumn("batch_id", F.lit(epoch_id).cast("bigint")), f"{out}/deltas")

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def spend_totals(spark: SparkSession, out: str) -> DataFrame:
    """Spend per report key over the whole stream; PaymentSum is null where every record's spend is undefined."""
    return read_batches(spark, f"{out}/deltas", SPEND_SCHEMA).groupBy(*REPORT_KEY).agg(
        money_sum(F.col("PaymentSum")).alias("PaymentSum"), money_sum(F.col("costSum")).alias("costSum"),
        F.sum("undefined").alias("undefined"))
