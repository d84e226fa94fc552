"""Data-quality measures of the log feed: rejects, repeated lines and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reject_counts(rejects: DataFrame, keys: list[str]) -> DataFrame:
    """Rejected records per ``keys`` and reason."""
    return rejects.groupBy(*keys, "reason").agg(F.count(F.lit(1)).alias("records"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts held by two or more rows, with copies and distinct files.

    Partial aggregation per (value, file) comes first, so a text repeated
    many times in one file is combined map-side before the final shuffle.
    """
    per_file = (lines.where(F.col("value") != "")
                .groupBy("value", "file_path").agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy("value")
            .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("files"))
            .where(F.col("copies") >= 2))


# The hour a log file covers: the ten digits after 'adlog-' in its name.
FILE_HOUR = r"regexp_extract(element_at(split(file_path, '/'), -1), '^adlog-([0-9]{10})', 1)"


def late_by_file(derived: DataFrame) -> DataFrame:
    """Per file, records whose request hour lies before the file's own hour."""
    hours = derived.selectExpr("file_path", f"{FILE_HOUR} AS file_hour",
                               "concat(ReqDate, ReqHour) AS req_hour")
    late = F.coalesce(F.col("req_hour").rlike("^[0-9]{10}$") & (F.col("req_hour") < F.col("file_hour")),
                      F.lit(False))
    flagged = hours.withColumn("late", late)
    return flagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("late").cast("bigint")).alias("late"),
        F.min(F.when(F.col("late"), F.col("req_hour"))).alias("earliest"))
