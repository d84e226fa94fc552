"""Small helpers for functions that run over Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, run: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` in batches of about 8 MB.

    Rows hold whole texts, so Spark's default of 64 MB a batch, held by both the
    JVM and Python for every core, would fill an executor's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return df.mapInArrow(run, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``max_bytes`` of text each.

    Every row comes out once and in order; a longer text is a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over all cores where the scan gives fewer partitions than cores.

    Call it on a plain scan only, where counting partitions starts no job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
