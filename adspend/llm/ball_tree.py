"""Ranked lexical search: exact inner products of sparse vectors with ball trees.

A document's vector has a whole number for each term, which grows with the
term's occurrences and less so in long documents.  A question's vector has the
weights of its terms, rare ones weighing more.  Their inner product is the
document's score.

A ball holds documents within a radius of their centroid, so none of them can
score above the centroid's product by more than the radius times the length of
the question.  Documents mostly differ in terms that a question lacks, so a ball
also has a radius in each single term, and the lower of both bounds holds.
Searches visit balls by their bounds and stop at the first that can't hold one
of the best documents; documents in leaves are scored in integers.  Only terms
that occur in a question matter, so vectors hold no others.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from adspend.llm.batches import map_batches, slices, spread, texts_as_bytes
from adspend.session import fresh_run_dir
from adspend.sources.tables import read_table

# Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERMS).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class BallTree:
    """Balls over documents given as ids and sparse rows: ``term`` and ``value`` from ``start`` on, none of them empty.

    ``scale`` has the root of each term's weight.  Bounds are taken in vectors
    multiplied by it, where those of questions are divided by it: products are
    the same, but radii no longer depend on common terms.
    """

    def __init__(self, ids: np.ndarray, start: np.ndarray, term: np.ndarray, value: np.ndarray, scale: np.ndarray):
        self.scale = scale
        # fewer, larger leaves where centroids are long
        self.leaf = max(64, 2 * len(ids) * len(scale) // 8_000_000)
        self.centres, self.radii, self.reach, self.below = [], [], [], []
        self.root = self._build(ids, np.append(start, len(term)), term, value)
        self.centres, self.radii, self.reach = np.stack(self.centres, 1), np.array(self.radii), np.stack(self.reach, 1)

    def _build(self, ids, start, term, value) -> int:
        x, weight = value * self.scale[term], len(self.scale)
        centre = np.bincount(term, x, weight) / len(ids)
        square = np.add.reduceat(x * x, start[:-1])
        apart = lambda p: square - 2 * np.add.reduceat(x * p[term], start[:-1]) + p @ p
        from_centre = apart(centre)
        node = len(self.below)
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(0.0, from_centre.max())))
        self.reach.append(np.zeros(weight, "i8"))  # centroid and radius in each term
        self.below.append(None)
        if len(ids) <= self.leaf:
            np.maximum.at(self.reach[node], term, value)
            self.below[node] = ids, start, term, value
            return node

        def row(k: int) -> np.ndarray:
            dense = np.zeros(weight)
            dense[term[start[k]:start[k + 1]]] = x[start[k]:start[k + 1]]
            return dense

        one = apart(row(int(from_centre.argmax())))
        near = one <= apart(row(int(one.argmax())))
        if not 0.02 < near.mean() < 0.98:  # one ball would hold nearly all: cut in halves by distance
            near = np.zeros(len(ids), bool)
            near[np.argsort(one, kind="stable")[:len(ids) // 2]] = True
        parts = []
        size = np.diff(start)
        for chosen in (near, ~near):
            entries = np.repeat(chosen, size)
            parts.append(self._build(ids[chosen], np.append(0, np.cumsum(size[chosen])), term[entries], value[entries]))
        self.below[node] = parts
        self.reach[node] = np.maximum(*(self.reach[p] for p in parts))
        return node

    def search(self, question: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Put the documents that score highest into ``best``, a heap of at most ``k`` (score, -id)."""
        asked = np.flatnonzero(question * self.scale)
        if not len(asked):
            return
        scaled = question[asked] / self.scale[asked]
        bounds = scaled @ self.centres[asked] + math.sqrt(scaled @ scaled) * self.radii
        bounds = bounds * (1 + 1e-9) + 1  # never below a true score, whatever was rounded
        bounds = np.minimum(bounds, (question[asked] @ self.reach[asked]) * (1 + 1e-9)).tolist()
        queue = [(-bounds[self.root], self.root)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == k and -bound < best[0][0]:
                return
            if isinstance(self.below[node], list):
                for child in self.below[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            ids, start, term, value = self.below[node]
            scores = np.add.reduceat(value * question[term], start[:-1])
            least = best[0][0] if len(best) == k else 1
            for row in np.flatnonzero(scores >= least).tolist():
                entry = int(scores[row]), -int(ids[row])
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: how many terms it has, and which of the vocabulary's how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, found = [], []
            for text in texts_as_bytes(batch.column("text")):
                words = terms(text)
                own = Counter(map(vocabulary.get, words))
                own.pop(None, None)
                sizes.append(len(words))
                found.append(own)
            ends = np.cumsum([0, *map(len, found)], dtype="i4")
            flat = [pa.array([v for own in found for v in part(own)], pa.int32()) for part in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(ends, f) for f in flat)],
                ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).transform(
        map_batches, run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def _search(vectors: DataFrame, questions: list[tuple], weight: np.ndarray, documents: int, length: int, k: int,
            tree_entries: int = 3_000_000) -> DataFrame:
    """The best documents for each question among those of every task."""
    asked = []
    for _, _, own in questions:
        asked.append(np.zeros(len(weight), "i8"))
        np.add.at(asked[-1], own, weight[own])
    scale = np.sqrt(weight)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in questions]
        held, entries = [], 0

        def flush() -> None:
            ids, size, term, value = map(np.concatenate, zip(*held))
            tree = BallTree(ids, np.cumsum(size) - size, term, value, scale)
            for question, own in zip(asked, best):
                tree.search(question, k, own)
            held.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            size = batch.column("terms").value_lengths().to_numpy()
            term, count = (batch.column(c).flatten().to_numpy().astype("i8") for c in ("terms", "counts"))
            # in whole numbers of any size, as the product can pass 64 bits
            long = np.array([75 + 25 * n * documents // length for n in batch.column("n").to_pylist()], "i8")
            value = 1_000_000_000 * count // (1000 * count + 12 * np.repeat(long, size))
            held.append((batch.column("doc_id").to_numpy(), size, term, value))
            entries += len(term)
            if entries >= tree_entries:
                flush()
                entries = 0
        if held:
            flush()
        rows = [(place, item, -doc, score) for (place, item, _), own in zip(questions, best) for score, doc in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["place", "item_id", "doc_id", "score"])

    return (vectors.where("doc_id is not null and size(terms) > 0")
            .transform(map_batches, run, "place bigint, item_id bigint, doc_id bigint, score bigint"))


def rank_documents(docs: DataFrame, items: DataFrame, folder: str, k: int = 20, block_bytes: int = 200_000) -> DataFrame:
    """The ``k`` highest-scoring of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score for scores above 0, ties to the
    smaller doc_id.  Items are taken in blocks of about ``block_bytes`` of text,
    each in one pass over the documents; ``folder`` takes the vectors.  Null and
    empty texts have no terms: such items have no results, and such documents
    count nowhere.  Documents without doc_id count in the statistics but are not
    ranked; rows that repeat a doc_id, or an item, are ranked each for themselves;
    other columns are ignored.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 10)).first()[0] or 0
    blocks = -(-size // block_bytes)
    ranked = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        vocabulary: dict[bytes, int] = {}
        questions = [(place, row.item_id, [vocabulary.setdefault(t, len(vocabulary)) for t in terms(row.text.encode())])
                     for place, row in enumerate(own)]
        if not vocabulary:
            continue
        count_terms(docs, vocabulary).write.parquet(f"{folder}/vectors{block}")
        vectors = spark.read.parquet(f"{folder}/vectors{block}")
        documents, length = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not documents:
            continue
        holding = np.zeros(len(vocabulary), "i8")  # one number a term of this block
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weight = np.array([term_weight(documents, h) for h in holding.tolist()], "i8")
        best = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
        found = _search(vectors, questions, weight, documents, length, k)
        ranked = ranked.unionByName(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                                    .select("item_id", "rank", "doc_id", "score"))
    return ranked


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rank_documents(docs, read_table(spark, tables_dir, "benchmark"), fresh_run_dir(spark, "ball-tree"))
