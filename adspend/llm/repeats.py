"""Remove passages that occur more than once, byte by byte, by prefix doubling.

Every position gets a rank for the string that starts there, first for single
bytes and then for twice as many at each step: the rank of a string is a hash
of the ranks of its two halves, so equal strings have equal ranks.  Positions
whose string is already unique drop out; those that stay equal up to the
threshold are repeats.

Doubling needs only the text itself, so it runs inside the tasks; comparing
ranks across texts is what Spark shuffles, in rounds of growing length.  In a
round, neighbouring starts are represented by the smallest rank of a shorter
string that all of them contain: equal strings choose the same one, wherever
they occur, so one row stands for many starts.  Rows whose rank is unique drop
out; where the whole neighbourhood is equal elsewhere it is a repeat; what
agrees only in part goes on to the next round with a longer short string, and
in the last round each start stands for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from adspend.llm.batches import map_batches, slices, spread, texts_as_bytes
from adspend.llm.files import open_folder
from adspend.session import fresh_run_dir
from adspend.sources.tables import read_table

SEGMENT = 1 << 20  # longer texts are ranked in overlapping segments
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, "u8")


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The rank of a string from those of its two parts."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _ranks(text: np.ndarray, length: int) -> np.ndarray:
    """The rank of the string of ``length`` bytes at each start, by doubling."""
    rank, size = _BYTES[text], 1
    while size <= length // 2:
        rank = _pair(rank[:-size], rank[size:])
        size *= 2
    return _pair(rank[:len(rank) - length + size], rank[length - size:])


def _smallest(rank: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` neighbouring ranks from each start on."""
    size = 1
    while size <= width // 2:
        rank = np.minimum(rank[:-size], rank[size:])
        size *= 2
    return np.minimum(rank[:len(rank) - width + size], rank[width - size:])


def _segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts joined into runs of bytes; for each of their parts: text, offset in it, where it begins, string starts."""
    parts, held, at = [], [], 0
    for k, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, SEGMENT):
            part = text[offset:offset + SEGMENT + length - 1]
            held.append((k, offset, at, len(part) - length + 1))
            parts.append(part)
            at += len(part)
            if at >= SEGMENT:
                yield np.frombuffer(b"".join(parts), "u1"), np.array(held).T
                parts, held, at = [], [], 0
    if held:
        yield np.frombuffer(b"".join(parts), "u1"), np.array(held).T


def _runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin, and their lengths."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype("i1"), [0]])))
    return edge[::2], edge[1::2] - edge[::2]


def _neighbourhoods(texts: DataFrame, length: int, short: int) -> DataFrame:
    """Runs of starts that share a short string, for ``texts`` (key, base, weight, text as binary).

    Each row has the first start and how many there are, the rank of the short
    string and that of the whole run.  Runs without ranks are starts whose
    string also starts elsewhere in the same run.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, bases, weights = (batch.column(c).to_numpy() for c in ("key", "base", "weight"))
            for flat, (text, offset, begins, count) in _segments(texts_as_bytes(batch.column("text")), length):
                rank, each = _ranks(flat, length), _ranks(flat, short)
                least = _smallest(each, length - short + 1)
                inside = np.zeros(len(rank) + 1, "i8")
                np.add.at(inside, begins, 1)
                np.add.at(inside, begins + count, -1)
                starts = np.flatnonzero(np.cumsum(inside[:-1]))
                value, own = least[starts], rank[starts]
                joins = (value[1:] == value[:-1]) & (np.diff(starts) == 1) & (short < length)
                first = np.concatenate([[0], np.flatnonzero(~joins) + 1])
                many = np.diff([*first, len(starts)])
                whole = _pair(_pair(np.add.reduceat(own * (own | np.uint64(1)), first), own[first]), many.astype("u8"))
                # a string that starts twice in a run has the short string twice
                twice = np.flatnonzero(joins & (each[starts[:-1]] == value[:-1]))
                at, size = [first], [many]
                for r in np.unique(np.searchsorted(first, twice, "right") - 1).tolist():
                    _, which, times = np.unique(own[first[r]:first[r] + many[r]], return_inverse=True, return_counts=True)
                    begin, held = _runs_of(times[which] > 1)
                    at.append(first[r] + begin)
                    size.append(held)
                at, size = np.concatenate(at), np.concatenate(size)
                part = np.searchsorted(begins, starts[at], "right") - 1
                extra = np.arange(len(at)) >= len(first)
                rest = np.zeros(extra.sum(), "i8")
                yield pa.RecordBatch.from_pydict({
                    "key": keys[text[part]], "at": bases[text[part]] + starts[at] - begins[part] + offset[part],
                    "base": bases[text[part]], "many": pa.array(size, pa.int32()), "weight": weights[text[part]],
                    "short": pa.array(np.concatenate([value[first].view("i8"), rest]), mask=extra),
                    "whole": pa.array(np.concatenate([whole.view("i8"), rest]), mask=extra)})

    return texts.select("key", "base", "weight", "text").transform(map_batches,
        run, "key bigint, at bigint, base bigint, many int, weight bigint, short bigint, whole bigint")


def _excerpts(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes that the strings starting in ``runs`` (key, base, at, many, weight) cover, as texts of their own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = [(key, r["at"], r["weight"], text[r["at"] - base:r["at"] - base + r["many"] + length - 1])
                   for key, base, text, own in zip(*(batch.column(c).to_pylist() for c in ("key", "base", "text", "runs")))
                   for r in own]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["key", "base", "weight", "text"])

    lists = runs.groupBy("key", "base").agg(F.collect_list(F.struct("at", "many", "weight")).alias("runs"))
    one_each = texts.select("key", "base", "text").join(lists, ["key", "base"])
    return one_each.transform(map_batches, cut, "key bigint, base bigint, weight bigint, text binary")


def repeated_starts(texts: DataFrame, folder: str, length: int = 200) -> DataFrame:
    """Starts (key, at, many) of strings of ``length`` bytes (128 at least) that also start elsewhere in ``texts``."""
    spark = texts.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found, kind = [], ["short", "whole"]
    rounds = (length // 3, length - 8, length)
    for k, short in enumerate(rounds):
        every = saved(_neighbourhoods(texts, length, short), f"ranked{k}")
        again = every.where("short is not null").groupBy("short").agg(
            F.count("*").alias("n"), F.sum("weight").alias("w")).where("n > 1 or w > 1").select("short")
        runs = saved(every.join(again, "short", "left_semi"), f"runs{k}")
        found.append(saved(every.where("short is null").select("key", "at", "many"), f"within{k}"))
        store, path = open_folder(f"{folder}/ranked{k}")  # written above and no longer needed
        store.delete_dir(path)
        classes = saved(runs.groupBy(kind).agg(F.sum("weight").alias("n"), F.min(
            F.struct("key", "at", "base", "many")).alias("one")), f"classes{k}")
        found.append(runs.join(classes.where("n > 1").select(kind), kind, "left_semi").select("key", "at", "many"))
        if short < length:
            partly = classes.groupBy("short").agg(F.count("*").alias("c")).where("c > 1").select("short")
            chosen = classes.join(partly, "short", "left_semi").select("one.*", F.col("n").alias("weight"))
            texts = saved(_excerpts(texts, chosen, length), f"excerpts{k}")
    return reduce(DataFrame.unionByName, found)


def remove_repeats(docs: DataFrame, folder: str, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in ``docs``.

    Adds to the rows of ``docs`` (doc_id, text) the columns ``kept`` (the
    remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, in place of
    any of these names.  Strings lie within one text and are judged on the
    input.  A null text is empty; of repeated rows, all lose what they share.
    A cut inside a character leaves its other bytes.  ``folder`` takes the
    intermediate tables.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*new)
    columns = docs.columns
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_key").alias("key"), F.lit(0).cast("bigint").alias("base"), F.lit(1).cast("bigint").alias("weight"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    starts = repeated_starts(texts, folder, length).groupBy(F.col("key").alias("_key")).agg(
        F.collect_list("at").alias("_at"), F.collect_list("many").alias("_many"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, at, many in zip(texts_as_bytes(batch.column("text")), *(batch.column(c) for c in ("_at", "_many"))):
                edges = np.zeros(len(text) + 1, "i8")
                if at.is_valid:
                    begin = at.values.to_numpy()
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + many.values.to_numpy() + length - 1, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    rest = np.frombuffer(text, "u1")[~gone].tobytes()
                    out.append((rest, len(text), len(text) - len(rest), len(_runs_of(gone)[0])))
                else:
                    out.append((text, len(text), 0, 0))
            types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                [*columns, *new])

    schema = StructType([*docs.schema.fields, StructField("kept", BinaryType()), *(StructField(c, LongType()) for c in new[1:])])
    return keyed.join(starts, "_key", "left").transform(map_batches, cut, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    cut = remove_repeats(docs, fresh_run_dir(spark, "repeats"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
