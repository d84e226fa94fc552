"""Byte-level BPE encoding and decoding by DuckDB queries inside each Spark task.

A piece of text starts as one row per byte: piece, position, token.  Each step
of a recursive query joins neighbouring tokens with the merge table and, in
every piece, contracts the leftmost pair of minimum rank; a piece is finished
when none of its pairs can be merged.  Decoding joins ids with the vocabulary
and strings the tokens' bytes together in order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspend.llm.batches import slices, spread, texts_as_bytes
from adspend.llm.encoding import WordEncoder
from adspend.sources.tables import read_table

# The split pattern that belongs to the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# g holds the piece's number above its 20 low bits and the position in them.
CONTRACT = """
with recursive tokens(g, tok, done) as (
    select g, tok, false from start
    union all (
        with pairs as materialized (
            select p.g, p.tok, p.next_g, case when p.next_g >> 20 = p.g >> 20 then m.merged end as merged
            from (select g, tok, lead(tok) over (order by g) as next_tok, lead(g) over (order by g) as next_g
                  from tokens where not done) p
            left join merges m on m.a = p.tok and m.b = p.next_tok),
        best as (
            select g >> 20 as piece, min((merged::bigint << 20) + (g & 1048575)) as pair,
                   arg_min(next_g, (merged::bigint << 20) + (g & 1048575)) as gone
            from pairs where merged is not null group by all)
        select p.g, case when (p.g & 1048575) = (b.pair & 1048575) then p.merged else p.tok end, b.pair is null
        from pairs p left join best b on p.g >> 20 = b.piece
        where b.pair is null or p.g <> b.gone))
select g >> 20 as piece, tok from tokens where done order by g
"""

DECODE = """
select text, string_agg(v.chars, '' order by i.pos) as chars
from ids i join vocabulary v on v.tok = i.tok group by text
"""


class ByteBpe:
    """The merge table and vocabulary of one rank file, in a DuckDB database in this process.

    Pieces of more than ``long_piece`` bytes, where one contraction a step
    would take time in the square of their length, have the same contractions
    made in the same order from a heap.
    """

    def __init__(self, path: str, pattern: str = PATTERN, batch: int = 20_000, long_piece: int = 200):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self.split, self.batch, self.long_piece = regex.compile(pattern), batch, long_piece
        merges = [(self.ranks[t[:k]], self.ranks[t[k:]], r) for t, r in self.ranks.items()
                  for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], "i4")
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        a, b, merged = map(lambda c: pa.array(c, pa.int32()), zip(*merges))
        self._table("merges", pa.table({"a": a, "b": b, "merged": merged}))
        # one character per byte, so that strings can be aggregated
        self._table("vocabulary", pa.table({"tok": pa.array(self.ranks.values(), pa.int32()),
                                            "chars": [t.decode("latin-1") for t in self.ranks]}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("rows_in", rows)
        self.db.execute(f"create table {name} as select * from rows_in")
        self.db.unregister("rows_in")

    def _contract(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        size = np.array([len(p) for p in pieces])
        flat = np.frombuffer(b"".join(pieces), "u1")
        piece = np.repeat(np.arange(len(pieces)), size)
        pos = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
        self.db.register("start", pa.table({"g": piece << 20 | pos, "tok": self.bytes[flat]}))
        found = self.db.sql(CONTRACT).to_arrow_table()
        self.db.unregister("start")
        ends = 4 * np.searchsorted(found["piece"].to_numpy(), np.arange(len(pieces) + 1))
        ids = found["tok"].to_numpy().astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _contract_long(self, piece: bytes) -> bytes:
        """One long piece: a heap of mergeable pairs over a linked list of tokens."""
        parts: list[bytes | None] = [piece[k:k + 1] for k in range(len(piece))]
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        heap: list[tuple[int, int, bytes]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                both = parts[left] + parts[after[left]]
                if both in self.ranks:
                    heapq.heappush(heap, (self.ranks[both], left, both))

        for k in range(len(parts)):
            offer(k)
        while heap:
            _, left, both = heapq.heappop(heap)
            right = after[left] if parts[left] is not None else -1
            if right < 0 or len(parts[left]) + len(parts[right]) != len(both):
                continue  # one of the two has been merged since
            parts[left], parts[right] = both, None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return np.array([self.ranks[p] for p in parts if p is not None], "<u4").tobytes()

    def encode_many(self, texts: list[str]) -> list[bytes]:
        split = [[p.encode() for p in self.split.findall(t)] for t in texts]
        pieces = sorted(set().union(*split), key=len)  # equal lengths need equally many steps
        short = [p for p in pieces if len(p) <= self.long_piece]
        ids: dict[bytes, bytes] = {}
        for k in range(0, len(short), self.batch):
            part = short[k:k + self.batch]
            ids.update(zip(part, self._contract(part)))
        for piece in pieces[len(short):]:
            ids[piece] = self._contract_long(piece)
        return [b"".join(map(ids.__getitem__, p)) for p in split]

    def decode_many(self, ids: list[bytes]) -> list[bytes]:
        size = np.array([len(i) // 4 for i in ids])
        tok = np.frombuffer(b"".join(ids), "<u4").astype("i4")
        self.db.register("ids", pa.table({"text": np.repeat(np.arange(len(ids), dtype="i4"), size),
                                          "pos": np.arange(len(tok), dtype="i4"), "tok": tok}))
        found = self.db.sql(DECODE).to_arrow_table()
        self.db.unregister("ids")
        out = [b""] * len(ids)
        for text, chars in zip(found["text"].to_pylist(), found["chars"].to_pylist()):
            out[text] = chars.encode("latin-1")
        return out


_LOADED: dict[tuple, tuple[ByteBpe, WordEncoder]] = {}


def _loaded(path: str, pattern: str) -> tuple[ByteBpe, WordEncoder]:
    """Loaded once in each Python worker, with its cache of encoded words."""
    if (path, pattern) not in _LOADED:
        bpe = ByteBpe(path, pattern)
        _LOADED[path, pattern] = bpe, WordEncoder(bpe.encode_many)
    return _LOADED[path, pattern]


def _with(batch: pa.RecordBatch, name: str, values: list[bytes]) -> pa.RecordBatch:
    return batch.append_column(name, pa.array(values, pa.binary()))


def encoded(batches: Iterable[pa.RecordBatch], path: str, pattern: str = PATTERN) -> Iterator[pa.RecordBatch]:
    """Add ``ids`` (little-endian unsigned 32-bit integers) to batches with ``text``."""
    _, words = _loaded(path, pattern)
    for batch in slices(batches, "text"):
        yield _with(batch, "ids", words.encode(texts_as_bytes(batch.column("text"))))


def decoded(batches: Iterable[pa.RecordBatch], path: str, pattern: str = PATTERN) -> Iterator[pa.RecordBatch]:
    """Add ``decoded``, the bytes that ``ids`` stand for."""
    bpe, _ = _loaded(path, pattern)
    for batch in slices(batches, "ids"):
        yield _with(batch, "decoded", bpe.decode_many(batch.column("ids").to_pylist()))


def encode_and_decode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id, ``ids`` and ``decoded`` of every row of ``docs`` (doc_id, text).

    Null and empty texts have no ids and decode to no bytes; repeated rows come
    out as often as they go in; other columns are ignored.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decoded(encoded(batches, ranks_path, pattern), ranks_path, pattern):
            yield batch.select(["doc_id", "ids", "decoded"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        both, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    both = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
