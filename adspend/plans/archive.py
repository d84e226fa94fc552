"""An archive of accepted ad records, each held once, split by request day and hour.

Later jobs read the days they need instead of log files, and don't meet
repeated deliveries.  Files are archived in batches that may come in any order:
a batch writes one row per distinct record of its files, with how many lines
hold it and where the first one is, to the record's day and hour.  Copies of a
record have the same request time, so they meet in one partition, where readers
add them up.  Old hours are thus never rewritten for a late record;
:func:`merge_archive` joins the batches of days that are read often.

Under the archive's root lie ``records`` (by ReqDate, ReqHour and batch_id),
``rejects``, and the progress of batches (``manifest``, ``ledger``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.buckets import req_date, req_hour
from ..operators.parse import accepted, parse_records, rejected
from ..schema import LINE_ID, RAW_FIELDS
from ..session import fresh_run_dir
from ..sinks import ledger
from ..sinks.tables import read_batches, write_batch_partitions
from ..sources.tables import log_lines, spread

HOUR = ["ReqDate", "ReqHour"]
ARCHIVE_COLUMNS = [*LINE_ID, "copies", *HOUR, *RAW_FIELDS]
ARCHIVE_SCHEMA = ("record binary, file_path string, line_no bigint, copies bigint, "
                  + ", ".join(f"{c} string" for c in [*RAW_FIELDS, *HOUR]) + ", batch_id bigint")


def joined_records(records: DataFrame) -> DataFrame:
    """One row per record: ``record`` (a digest), its first line, the sum of ``copies``, and ``_text``, its 46 fields.

    ``records`` are accepted records, or rows of an archive.  Fields hold no
    commas, so joining them by commas keeps different records apart; the joined
    text is also what is sorted and sent, as 46 columns take several times the room.
    """
    records = records.withColumn("_text", F.concat_ws(",", *RAW_FIELDS))
    if "record" not in records.columns:
        records = records.selectExpr("*", "unhex(sha2(_text, 256)) AS record", "1L AS copies",
                                     f"{req_date()} AS ReqDate", f"{req_hour()} AS ReqHour")
    return records.groupBy("record", *HOUR).agg(
        F.min(F.struct(*LINE_ID, "_text")).alias("_first"), F.sum("copies").alias("copies")).select(
        "record", "_first.*", "copies", *HOUR)


def with_fields(records: DataFrame, text: str = "_text") -> DataFrame:
    """The 46 fields that the column ``text`` holds, joined by commas, in its place."""
    rest = [c for c in records.columns if c != text]
    fields = records.withColumn("_fields", F.split(text, ","))
    return fields.select(*rest, *[F.col("_fields")[i].alias(c) for i, c in enumerate(RAW_FIELDS)])


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record, see :func:`joined_records`, with its 46 fields as columns."""
    return with_fields(joined_records(records))


def archive_files(spark: SparkSession, lines: DataFrame, root: str, max_files: int | None = None) -> int | None:
    """Archive the files of ``lines`` (file_path, line_no, value) that are not archived yet; returns the batch id.

    A batch that was stopped part-way is repeated first, with its own files, and
    replaces what it had written.  ``max_files`` takes the first files by path.
    None means that nothing was left to do.
    """
    manifest, done = f"{root}/manifest", f"{root}/ledger"
    batch_id = ledger.incomplete_batch(spark, manifest, done)
    if batch_id is None:
        todo = lines.select("file_path").distinct().join(
            ledger.read_ledger(spark, done).select("file_path"), "file_path", "left_anti")
        if max_files is not None:  # one row per file in this window
            todo = todo.withColumn("_n", F.row_number().over(Window.orderBy("file_path"))).where(F.col("_n") <= max_files)
        if not todo.limit(1).count():
            return None
        batch_id = ledger.max_batch_id(spark, manifest) + 1
        ledger.record_files(todo, manifest, batch_id)
    files = ledger.read_manifest(spark, manifest).where(F.col("batch_id") == batch_id).select("file_path")
    parsed = parse_records(spread(lines).join(files, "file_path", "left_semi"), LINE_ID)
    # Both outputs read the parsed lines: rejected ones as they came, records as their joined fields.
    text = F.when(F.col("reason").isNull(), F.concat_ws(",", *RAW_FIELDS)).otherwise(F.col("value"))
    parsed = parsed.select(*LINE_ID, text.alias("value"), "reason").persist(StorageLevel.MEMORY_AND_DISK)
    bid = F.lit(batch_id).cast("bigint")
    try:
        write_batch_partitions(rejected(parsed, LINE_ID).withColumn("batch_id", bid), f"{root}/rejects")
        records = with_fields(parsed.where("reason IS NULL").select(*LINE_ID, "value"), "value")
        _write(joined_records(records), root, bid)
    finally:
        parsed.unpersist()
    counts = lines.join(files, "file_path", "left_semi").groupBy("file_path").agg(F.count("*").alias("lines"))
    refused = read_batches(spark, f"{root}/rejects", "file_path string, batch_id bigint").where(F.col("batch_id") == batch_id)
    counts = (counts.join(refused.groupBy("file_path").agg(F.count("*").alias("rejected")), "file_path", "left").na.fill(0)
              .withColumn("accepted", F.col("lines") - F.col("rejected")))
    ledger.mark_complete(counts, done, batch_id)
    return batch_id


def _write(records: DataFrame, root: str, batch_id: Column) -> None:
    """Write one batch, its hours in files of even size: a busy hour is shared by several tasks."""
    rows = records.withColumn("batch_id", batch_id).hint("rebalance", *HOUR)
    ((with_fields(rows) if "_text" in rows.columns else rows)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*HOUR, "batch_id").parquet(f"{root}/records"))


def _days(first_day: str | None, last_day: str | None) -> Column:
    wanted = F.lit(True)
    if first_day is not None:
        wanted = wanted & (F.col("ReqDate") >= first_day)
    if last_day is not None:
        wanted = wanted & (F.col("ReqDate") <= last_day)
    return wanted


def read_archive(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Every archived record once, with its first line and its number of copies.

    With days (``yyyyMMdd``, both included) only their partitions are read.
    Records without a request time have null days and are read without a limit.
    """
    merged = read_batches(spark, f"{root}/merged", "day string, through bigint, batch_id bigint")
    latest = merged.groupBy("day").agg(F.max("batch_id").alias("version"), F.max("through").alias("through"))
    rows = read_batches(spark, f"{root}/records", ARCHIVE_SCHEMA).where(_days(first_day, last_day))
    # a merged day is its latest merge, whose number is negative, and the batches since
    rows = rows.join(F.broadcast(latest), rows.ReqDate == latest.day, "left").where(
        "if(batch_id < 0, -batch_id = version, batch_id > coalesce(through, 0))")
    return distinct_records(rows).select(*ARCHIVE_COLUMNS)


def merge_archive(spark: SparkSession, root: str, first_day: str, last_day: str) -> None:
    """Write the days from ``first_day`` to ``last_day`` anew with one row per record.

    Run it between batches.  The merged rows count once the days are entered in
    ``merged``, which is written last; the batches' own rows stay for their
    owner to retire.
    """
    through = ledger.max_batch_id(spark, f"{root}/manifest")
    if ledger.incomplete_batch(spark, f"{root}/manifest", f"{root}/ledger") is not None:
        raise ValueError("a batch is incomplete: archive its files first")
    version = 1 + (read_batches(spark, f"{root}/merged", "batch_id bigint").agg(F.max("batch_id")).first()[0] or 0)
    records = read_archive(spark, root, first_day, last_day)
    fields = ", ".join(RAW_FIELDS)
    _write(records.selectExpr(f"unhex(sha2(concat_ws(',', {fields}), 256)) AS record", *LINE_ID, "copies", *RAW_FIELDS, *HOUR),
           root, F.lit(-version).cast("bigint"))
    days = read_batches(spark, f"{root}/records", ARCHIVE_SCHEMA).where(F.col("batch_id") == -version).select("ReqDate").distinct()
    write_batch_partitions(days.select(F.col("ReqDate").alias("day"), F.lit(through).cast("bigint").alias("through"),
                                       F.lit(version).cast("bigint").alias("batch_id")).coalesce(1), f"{root}/merged")


def log_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every accepted record of all log files, done ones included, archived once and read back."""
    root = root or fresh_run_dir(spark, "log_archive")
    while archive_files(spark, log_lines(spark, tables_dir), root) is not None:
        pass
    return read_archive(spark, root)
