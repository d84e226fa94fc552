"""Data-quality reports over the log feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..schema import LINE_ID
from ..operators.parse import rejected
from ..sources.tables import log_lines
from .records import derived_records, parsed_log


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per file and first reason."""
    return quality.reject_counts(rejected(parsed_log(spark, tables_dir), LINE_ID), ["file_path"])


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts delivered more than once across the log files."""
    return quality.repeated_lines(log_lines(spark, tables_dir))


def late_records_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, accepted records that belong to an hour before the file's hour."""
    return quality.late_by_file(derived_records(spark, tables_dir))
