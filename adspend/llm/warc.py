"""Deduplicated WARC archives: each payload is stored once, and later records revisit it.

Headers, which hold ids and payload digests only, are shuffled by digest to find
the first record of each payload; the payloads themselves never are.
Records joined to an earlier original become ``revisit`` records: they keep the
HTTP headers, with the payload's length, and name the original; all others are
``response`` records.  Every record gets fresh WARC headers and is a gzip
member of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspend.llm.batches import slices, spread
from adspend.llm.files import open_folder, write_once
from adspend.session import fresh_run_dir
from adspend.sources.tables import read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _header_value(text: str | None) -> str:
    return " ".join((text or "").split())


def build_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record: a revisit of ``original`` if that is given, else a response with the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date, "WARC-Target-URI": _header_value(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if page_id is not None:
        head["Page-ID"] = page_id
    if original is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(original), "Refers-To-Page-ID": original}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"a record should begin here: {line[:40]!r}")
        head = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            head[name] = value
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The records that revisit another page: page_id, digest and ``original``, the smallest page_id with the digest.

    ``headers`` has page_id, digest and n_bytes.  Payloads below ``min_bytes``
    are not shared.  Repeated headers give one row.
    """
    alike = headers.where(F.col("n_bytes") >= min_bytes)
    shared = (alike.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1 and original is not null").drop("n"))
    return alike.join(shared, "digest").where("not page_id <=> original").select("page_id", "digest", "original").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, level: int = 3) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files; returns the file names.

    A null html is an empty payload.  A row that repeats the page_id of a
    payload's first record is a response too, and so is a shared payload
    without any page_id.  Other columns are ignored; an empty table gives no
    files.  ``folder`` must be new: its table ``headers`` lists every page with
    the digest and length of its payload.  The archives are written when the
    result is first computed; keep it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches, "html") for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return

        def records(out) -> None:
            row = first
            while row is not None:
                record = build_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["original"], date)
                member = zlib.compressobj(level, zlib.DEFLATED, 31)
                out.write(member.compress(record) + member.flush())
                row = next(rows, None)

        name = write_once(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.gz", records)
        yield pa.RecordBatch.from_pydict({"file": [name]})

    chosen = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    digest = F.unhex(F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")))
    chosen.select("page_id", digest.alias("digest"), F.coalesce(F.octet_length("html"), F.lit(0)).alias("n_bytes")
                  ).write.parquet(f"{folder}/headers")
    revisits = resolve_revisits(pages.sparkSession.read.parquet(f"{folder}/headers"), min_bytes)
    # a page keeps its own payload: the join deals them by page, however many share one
    found = chosen.withColumn("digest", digest).alias("p").join(
        revisits.alias("r"), F.expr("p.page_id <=> r.page_id and p.digest = r.digest"), "left")
    return found.select("p.page_id", "url", "html", "original").mapInArrow(write, "file string")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives, with the length and digest of its full payload."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for file in (f for batch in batches for f in batch.column("file").to_pylist()):
            out = []
            with store.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                for head, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response":
                        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"payload of {head['WARC-Record-ID']} in {file} has changed")
                        size = len(payload)
                    else:  # the payload is with the original
                        size = int(http.rpartition(b"Content-Length: ")[2])
                    page, original = head.get("Page-ID"), head.get("Refers-To-Page-ID")
                    out.append((page and int(page), size, digest, head["WARC-Type"], original and int(original)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    # a given number, as Spark would join rows this small into one task that reads every file
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)


def page_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated archives under the shared working folder and read them back."""
    folder = fresh_run_dir(spark, "archives")
    pages = spread(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    write_archives(pages, f"{folder}/files").write.parquet(f"{folder}/written")
    return read_archives(spark.read.parquet(f"{folder}/written"), f"{folder}/files")
