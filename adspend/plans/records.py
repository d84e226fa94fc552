"""Record-level jobs over the log lines: parsing, rejects, flags, buckets and money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.buckets import batch_label, req_date, req_hour
from ..functions.keys import legacy_key
from ..operators.audience import with_first_seen
from ..operators.enrich import derive, enriched_columns
from ..operators.parse import accepted, parse_records, rejected
from ..schema import LINE_ID, RAW_FIELDS
from ..sources.tables import log_lines, spread
from ..sources.text_log import pending

# Run time used for the batch label when none is given.
DEFAULT_RUN_TIME = dt.datetime(2024, 4, 1, 0, 0, 0)


def parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the log, split and trimmed, with its reject reason."""
    return parse_records(spread(log_lines(spark, tables_dir)), LINE_ID)


def accepted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted(parsed_log(spark, tables_dir))


def derived_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with flags, buckets, cost and plain spend."""
    return derive(accepted_records(spark, tables_dir))


def parse_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 46 trimmed string fields of every line that has all of them."""
    parsed = parsed_log(spark, tables_dir)
    return parsed.where(F.col(RAW_FIELDS[-1]).isNotNull()).select(*LINE_ID, *RAW_FIELDS)


def filter_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with the first reason that applies."""
    return rejected(parsed_log(spark, tables_dir), LINE_ID)


def enrich_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 58-column enriched table, all files as one batch, empty registry, no margins."""
    enriched = with_first_seen(derived_records(spark, tables_dir))
    return enriched.select(*enriched_columns(LINE_ID))


def time_buckets(spark: SparkSession, tables_dir: str,
                 run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Day and hour buckets sliced from the request time, plus the run's batch label."""
    run = f"TIMESTAMP_NTZ'{run_time:%Y-%m-%d %H:%M:%S}'"
    return accepted_records(spark, tables_dir).selectExpr(
        *LINE_ID, "RequestDate", f"{req_date()} AS ReqDate", f"{req_hour()} AS ReqHour",
        f"{batch_label(run)} AS batch_label")


def audience_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's legacy key strings in both namespaces."""
    return accepted_records(spark, tables_dir).selectExpr(
        *LINE_ID, f"{legacy_key(repr('show'))} AS show_key", f"{legacy_key(repr('click'))} AS click_key")


def _flag_job(spark: SparkSession, tables_dir: str, name: str, cond: str) -> DataFrame:
    return accepted_records(spark, tables_dir).selectExpr(*LINE_ID, f"{rules.flag(cond)} AS {name}")


def flag_impression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_job(spark, tables_dir, "IsShow", rules.is_impression())


def flag_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_job(spark, tables_dir, "IsClick", rules.is_click())


def flag_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_job(spark, tables_dir, "IsTakeBid", rules.took_bid())


def flag_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_job(spark, tables_dir, "IsSuccessBid", rules.won_bid())


def flag_impression_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_job(spark, tables_dir, "IndependentAudience", rules.is_impression_audience())


def flag_click_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_job(spark, tables_dir, "IndependentAudienceclickAudience", rules.is_click_audience())


def filter_billable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that incur spend and cost."""
    return (accepted_records(spark, tables_dir).where(rules.billable())
            .select(*LINE_ID, "AdvertisersID", "ADOrderID", "ADCreativeID", "WinPrice"))


def media_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_records(spark, tables_dir).selectExpr(*LINE_ID, f"{rules.media_cost()} AS cost")


def advertiser_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend with no margin document configured."""
    return accepted_records(spark, tables_dir).selectExpr(*LINE_ID, f"{rules.plain_payment()} AS Payment")


def negative_cost_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable records with a negative win price: negative cost, no spend."""
    records = accepted_records(spark, tables_dir).where(f"{rules.billable()} AND _price < 0")
    return records.selectExpr(*LINE_ID, "AdvertisersID", "WinPrice",
                              f"{rules.media_cost('true')} AS cost",
                              f"{rules.plain_payment('true')} AS Payment")


def scan_pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every file not yet marked done, unchanged."""
    return pending(log_lines(spark, tables_dir)).select(*LINE_ID, "value")
