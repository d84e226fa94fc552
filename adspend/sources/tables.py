"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the default parallelism.

    Parsing is CPU-bound; when the input gives fewer scan splits than
    cores (one row group, or whole compressed files), rows are spread
    round-robin first.  Inputs with enough splits are left as they are.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores)
    except Exception:
        pass
    return df


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``adlog_lines``: file_path, line_no, value, one row per line of a log file."""
    return read_table(spark, folder, "adlog_lines")


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """``seen_audiences``: the audience registry written by earlier batches."""
    return read_table(spark, folder, "seen_audiences")
