"""Cost-balanced packing of documents into fixed-length training sequences.

A document of n tokens costs about ``linear * n + quadratic * n * n`` to
attend over.  Documents are taken by descending cost, and each goes to the
sequence that has cost least so far among those with room for it.  Documents
longer than a sequence fill whole ones first; a document that fits nowhere is
cut to fill the room that is left, so that sequences come out full.

Each task packs its own rows in groups of ``group_sequences`` sequences and
carries the unfilled rest on, so nothing is shuffled and memory stays bounded.
What remains at a task's end is cut into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspend.llm.batches import map_batches, slices, spread, texts_as_bytes
from adspend.llm.encoding import tokenizer_encoder
from adspend.sources.tables import read_table

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")

Piece = tuple[int, int, int]  # document, start, length


def balance(pieces: list[Piece], capacity: int, linear: float = 1.0,
            quadratic: float = 1 / 2048) -> list[list[Piece]]:
    """Fill ``total // capacity`` sequences; the tokens left over form a last, shorter one.

    Pieces are at most ``capacity`` long.  Every token lands in exactly one
    sequence and every sequence but the last is full.
    """
    total = sum(n for _, _, n in pieces)
    count = -(-total // capacity)
    sequences: list[list[Piece]] = [[] for _ in range(count)]
    room, cost = np.full(count, capacity), np.zeros(count)
    if total % capacity:
        room[-1] = total % capacity
    homeless: list[Piece] = []
    for doc, start, n in sorted(pieces, key=lambda p: -p[2]):
        k = int(np.where(room >= n, cost, np.inf).argmin())
        if room[k] >= n:
            sequences[k].append((doc, start, n))
            room[k] -= n
            cost[k] += linear * n + quadratic * n * n
        else:
            homeless.append((doc, start, n))
    room = room.tolist()
    k = 0
    for doc, start, n in homeless:
        while n:
            while not room[k]:
                k += 1
            take = min(n, room[k])
            sequences[k].append((doc, start, take))
            room[k] -= take
            start, n = start + take, n - take
    return sequences


def powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """Cut one sequence into sequences whose lengths are powers of two, longest first."""
    left = sum(n for _, _, n in sequence)
    pieces = sequence[::-1]
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        out = []
        while size:
            doc, start, n = pieces.pop()
            take = min(n, size)
            out.append((doc, start, take))
            size -= take
            if take < n:
                pieces.append((doc, start + take, n - take))
        yield out


def _pack(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int,
          group_sequences: int) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer_encoder(path, drops_space=True)
    end = np.array([end_id], "<u4").tobytes()
    made = TaskContext.get().partitionId() << 32
    docs: dict[int, tuple] = {}  # number -> doc_id, ids
    pending: list[Piece] = []
    tokens = seen = 0

    def rows(sequences) -> pa.RecordBatch:
        nonlocal made
        out = []
        for sequence in sequences:
            offset = 0
            for doc, start, n in sequence:
                doc_id, ids = docs[doc]
                out.append((doc_id, start, n, ids[4 * start:4 * (start + n)], len(ids) // 4, made, offset))
                offset += n
            made += 1
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    for batch in slices(batches, "text"):
        ids = encoder.encode(texts_as_bytes(batch.column("text")))
        for doc_id, own in zip(batch.column("doc_id").to_pylist(), ids):
            own += end
            docs[seen] = doc_id, own
            n = len(own) // 4
            pending += [(seen, s, min(capacity, n - s)) for s in range(0, n, capacity)]
            tokens += n
            seen += 1
        if tokens >= capacity * group_sequences:
            *full, rest = balance(pending, capacity)
            yield rows(full)
            pending, tokens = rest, sum(n for _, _, n in rest)
            docs = {d: docs[d] for d, _, _ in rest}
    if pending:
        *full, rest = balance(pending, capacity)
        yield rows([*full, *([rest] if sum(n for _, _, n in rest) == capacity else powers_of_two(rest))])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 2048,
                   group_sequences: int = 512) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: where it lies in the document
    (``start``, ``length``), its ``ids`` as little-endian unsigned 32-bit
    integers, the document's token count with the end id, and the sequence and
    ``offset`` that hold it.  Null and empty texts are an end id alone; repeated
    rows are packed each for themselves; other columns are ignored; an empty
    table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).transform(map_batches,
        lambda batches: _pack(batches, tokenizer_path, end_id, capacity, group_sequences), PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens, with a checksum of each piece."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
