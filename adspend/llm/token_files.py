"""Token files: ids packed into the fewest bits that the vocabulary needs.

A file holds blocks of ``BLOCK`` ids, bit-packed little-endian; then an Arrow
stream with each document's id, in file order, and token count; then the block
offsets as unsigned 64-bit integers; then the trailer: where the documents
begin, how many blocks and ids there are, and the width.  Any block can be read
and unpacked by itself with a few numpy operations.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adspend.llm.batches import slices, texts_as_bytes
from adspend.llm.encoding import tokenizer_encoder
from adspend.llm.files import open_folder, write_once
from adspend.session import fresh_run_dir
from adspend.sources.tables import read_table

BLOCK = 1 << 16
_TRAILER = struct.Struct("<QQQQ")


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ids below ``2 ** width`` (width 1 to 32) into ``width`` bits each; larger ids are an error."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit in {width} bits: state the tokenizer's vocabulary size")
    rows = -(-len(ids) // 64)
    padded = np.zeros(rows * 64, "<u8")
    padded[:len(ids)] = ids
    padded = padded.reshape(rows, 64)
    words = np.zeros((rows, width), "<u8")
    for k in range(64):  # 64 ids fill exactly ``width`` words
        word, shift = divmod(k * width, 64)
        words[:, word] |= padded[:, k] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= padded[:, k] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    words = np.frombuffer(data, "<u8").reshape(-1, width)
    ids = np.empty((len(words), 64), "<u4")
    mask = np.uint64((1 << width) - 1)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        ids[:, k] = value & mask
    return ids.reshape(-1)[:count]


class TokenFile:
    """Random access to one token file: ``TokenFile(source)[a:b]`` reads only the blocks that hold a..b."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - _TRAILER.size)
        docs_at, blocks, self.count, self.width = _TRAILER.unpack(source.read(_TRAILER.size))
        source.seek(docs_at)
        tail = source.read(size - _TRAILER.size - docs_at)
        self.offsets = np.frombuffer(tail[len(tail) - 8 * (blocks + 1):], "<u8")
        self.docs = pa.ipc.open_stream(tail[:len(tail) - 8 * (blocks + 1)]).read_all()

    def block(self, k: int) -> np.ndarray:
        self.source.seek(int(self.offsets[k]))
        data = self.source.read(int(self.offsets[k + 1] - self.offsets[k]))
        return unpack_bits(data, self.width, min(BLOCK, self.count - k * BLOCK))

    def __getitem__(self, part: slice) -> np.ndarray:
        a, b, _ = part.indices(self.count)
        if a >= b:
            return np.empty(0, "<u4")
        ids = np.concatenate([self.block(k) for k in range(a // BLOCK, (b - 1) // BLOCK + 1)])
        return ids[a % BLOCK:a % BLOCK + b - a]


def write_token_file(out, documents: Iterable[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write (doc_id, ids as little-endian uint32) to a stream; returns documents and ids written."""
    offsets, doc_ids, counts, waiting, held, total = [0], [], [], [], 0, 0

    def flush(ids: np.ndarray) -> None:
        data = pack_bits(ids, width)
        out.write(data)
        offsets.append(offsets[-1] + len(data))

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        counts.append(len(ids) // 4)
        waiting.append(ids)
        held += len(ids) // 4
        total += len(ids) // 4
        if held >= BLOCK:
            ready = np.frombuffer(b"".join(waiting), "<u4")
            whole = held - held % BLOCK
            for a in range(0, whole, BLOCK):
                flush(ready[a:a + BLOCK])
            waiting, held = [ready[whole:].tobytes()], held - whole
    if held:
        flush(np.frombuffer(b"".join(waiting), "<u4"))
    docs = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as writer:
        writer.write_table(docs)
    out.write(sink.getvalue())
    out.write(np.array(offsets, "<u8").tobytes())
    out.write(_TRAILER.pack(offsets[-1], len(offsets) - 1, total, width))
    return len(doc_ids), total


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                 vocabulary: int = 50_257) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write token files to ``folder`` in ascending doc_id order.

    Each document ends with ``end_id``.  Null and empty texts are that id alone,
    a null doc_id comes first, repeated rows are written each for themselves,
    other columns are ignored.  Returns one row per file: file, its number in
    the order of documents, documents and ids.  The files are written when the
    result is first computed; keep it, as a table or a checkpoint.
    """
    width = (vocabulary - 1).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()

        def documents():
            for batch in slices(batches, "text"):
                ids = encoder.encode(texts_as_bytes(batch.column("text")))
                for doc_id, own in zip(batch.column("doc_id").to_pylist(), ids):
                    yield doc_id, own + end

        part, written = TaskContext.get().partitionId(), []
        rows = documents()
        first = next(rows, None)
        if first is not None:
            name = write_once(folder, f"tokens-{part:06d}.bin",
                              lambda out: written.extend(write_token_file(out, _after(first, rows), width)))
            yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int64()),
                                              "documents": pa.array([written[0]], pa.int64()),
                                              "ids": pa.array([written[1]], pa.int64())})

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(write, "file string, part bigint, documents bigint, ids bigint")


def _after(first, rest):
    yield first
    yield from rest


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """Read token files back, one row per document: doc_id, start, n_tokens and its ids' crc32.

    ``start`` counts the ids of all documents before it, over all files.
    """
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("file", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    tokens = TokenFile(source)
                    counts = tokens.docs["n_tokens"].to_numpy()
                    starts = np.cumsum(counts) - counts
                    sums, k, ids = [], -1, None
                    for start, count in zip(starts.tolist(), counts.tolist()):
                        crc, at = 0, start
                        while at < start + count:
                            if at // BLOCK != k:
                                k = at // BLOCK
                                ids = tokens.block(k)
                            own = ids[at % BLOCK:at % BLOCK + start + count - at]
                            crc = zlib.crc32(own.tobytes(), crc)
                            at += len(own)
                        sums.append(crc)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": tokens.docs["doc_id"].combine_chunks(), "start": pa.array(starts + row["base"], pa.int64()),
                        "n_tokens": pa.array(counts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    # a given number, as Spark would join rows this small into one task that reads every file
    return files.repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to token files under the shared working folder and read them back."""
    folder = fresh_run_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    files = write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{folder}/files")
    files.write.parquet(f"{folder}/manifest")
    return read_tokens(spark.read.parquet(f"{folder}/manifest"), f"{folder}/files")
