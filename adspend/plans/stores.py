"""Loading report documents into a store that can only overwrite by document id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.report import documents_of_batches
from ..session import fresh_run_dir
from ..sinks.documents import ID_COLUMNS, document_id, read_by_id, read_documents, write_by_id
from ..sources.tables import log_lines, read_table
from .jobs import BatchOutputs, run_batch


def with_stable_ids(docs: DataFrame) -> DataFrame:
    """Stored documents under ids that a later write of the same batch finds again.

    Of a batch's documents for one report key, the one that counts stays.
    Documents without a batch keep their own ids, and all of them stay.
    """
    counted = documents_of_batches(docs).where("NOT superseded").withColumn("_id", F.expr(document_id()))
    return counted.select(*ID_COLUMNS).unionByName(docs.where("batch_id IS NULL").select(*ID_COLUMNS))


def load_batch(report: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's report rows to the store, overwriting what an earlier attempt left."""
    docs = report.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    write_by_id(docs.withColumn("_id", F.expr(document_id())), path, batch_id)


def report_store_by_id(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored documents, and those of a new batch over all pending files, in a store kept by id."""
    root = root or fresh_run_dir(spark, "store_by_id")
    stored = read_table(spark, tables_dir, "report_docs")
    write_by_id(with_stable_ids(stored), f"{root}/store", 0)
    out = BatchOutputs(f"{root}/batch")
    ran = run_batch(spark, log_lines(spark, tables_dir), out, None)
    batch_id = 1 + (stored.agg(F.max("batch_id")).first()[0] or 0)
    if ran is not None:
        load_batch(read_documents(spark, out.documents).where(F.col("batch_id") == ran), f"{root}/store", batch_id)
    return read_by_id(spark, f"{root}/store")
