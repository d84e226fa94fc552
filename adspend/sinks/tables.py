"""Partitioned Parquet outputs where rewriting a batch replaces it.

Every output is partitioned by ``batch_id`` and written with dynamic
partition overwrite, so a retried or replayed batch replaces exactly its
own partition and never appends a second copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_batch_partitions(df: DataFrame, path: str, fmt: str = "parquet",
                           partition_col: str = "batch_id") -> None:
    """Write ``df`` partitioned by batch, replacing only the batches it holds."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .format(fmt)
       .save(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    try:
        hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))
    except Exception:
        try:
            spark.read.format("binaryFile").load(path).limit(0).collect()
            return True
        except AnalysisException:
            return False


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a batch-partitioned output; an output never written reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path)
