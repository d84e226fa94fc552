"""Near-duplicate texts by HyperMinHash sketches, confirmed on full shingle sets.

A text's set holds its distinct runs of five words.  Its sketch has one
register per hash function: how many leading zeros the smallest hash value has,
and the bits that follow.  Registers are compared in bands; texts that agree in
a band are candidates, an estimate of their similarity that allows for chance
collisions of registers drops the hopeless ones, and the rest are compared set
by set.

Texts with equal sets form one class and go on as one row.  Within a bucket
every class is first compared with one centre, not with all others, so a bucket
of any size makes one pair a row; a few more rounds take other centres.  Where a
bucket still holds several components, all its classes from different ones are
compared in blocks, so no link within a bucket is missed.  Texts that share a
template without being near copies can fill a bucket of any size; there only
classes that share one of their rarest shingles are compared, which every pair
with the wanted overlap does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adspend.llm.batches import map_batches, slices, spread, texts_as_bytes
from adspend.session import fresh_run_dir
from adspend.sources.tables import read_table

REGISTERS, ROWS, MANTISSA = 64, 4, 10  # registers, registers in a band, bits kept after the leading zeros
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F], "u8")
_HASHES = np.random.default_rng(7).integers(0, 1 << 63, REGISTERS, "u8") * np.uint64(2) + np.uint64(1)
# Chance that registers of different values agree, for sets of equal size.
COLLISION = 0.1699 / (1 << MANTISSA)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Words(dict):
    """64-bit hashes of words, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


_WORDS = _Words()


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(_WORDS.__getitem__, words), "u8", len(words))
    if len(words) < width:
        runs = np.array([int.from_bytes(hashlib.blake2b(b" ".join(words), digest_size=8).digest(), "little")], "u8")
    else:
        runs = np.zeros(len(words) - width + 1, "u8")
        for k in range(width):
            runs = _scrambled((runs + hashes[k:k + len(runs)]) * _MIX[k % 5])
    return np.unique(runs)


def sketch(runs: np.ndarray) -> np.ndarray:
    """The registers of a set: leading zeros of each smallest hash value, and the bits after them."""
    least = np.full(REGISTERS, ~np.uint64(0))
    for k in range(0, len(runs), 1024):
        least = np.minimum(least, _scrambled(runs[k:k + 1024, None] * _HASHES).min(0))
    zeros = (64 - np.frexp(least.astype("f8"))[1]).clip(0, 63).astype("u8")
    rest = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA)
    return (zeros << np.uint64(MANTISSA) | rest).astype("<u2")


def sketch_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (a digest of the whole set) and registers of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(t) for t in texts_as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_id", "registers"])
        _WORDS.clear()  # the worker goes on to other work

    return docs.select("doc_id", F.col("text").cast("string")).transform(map_batches,
        run, "doc_id bigint, n_shingles bigint, set_id binary, registers binary")


def _estimated(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Keep pairs (a, b) whose sizes allow, and whose registers suggest, a similarity of ``least``."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("class_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                           F.col("registers").alias(f"r_{side}")), side)
    possible = pairs.where(f"least(n_a, n_b) >= {least} * greatest(n_a, n_b)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("r_a", "r_b"))
            n, m = (batch.column(c).to_numpy().astype("f8") for c in ("n_a", "n_b"))
            chance = COLLISION * 4 * n * m / (n + m) ** 2
            similarity = ((a == b).mean(1) - chance) / (1 - chance)
            # four to five standard errors below the limit
            yield batch.select(["a", "b"]).filter(pa.array(similarity >= least - 0.25))

    return possible.select("a", "b", "n_a", "n_b", "r_a", "r_b").transform(map_batches, run, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs whose full sets overlap by ``percent`` of their union."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("runs").alias(f"s_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for a, b in zip(batch.column("s_a"), batch.column("s_b")):
                a, b = (np.frombuffer(x.as_buffer(), "u8") for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                same.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return pairs.select("a", "b", "s_a", "s_b").transform(map_batches, run, "a bigint, b bigint")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the documents in ``wanted`` (doc_id)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs = [shingles(t).tobytes() for t in texts_as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, pa.binary())], ["doc_id", "runs"])
        _WORDS.clear()

    return docs.select("doc_id", F.col("text").cast("string")).join(wanted, "doc_id", "left_semi").transform(map_batches,
        run, "doc_id bigint, runs binary")


def _mixed(rows: DataFrame, size: int, met: int = 0) -> DataFrame:
    """The buckets of ``rows`` that hold several components and more than ``met`` classes, each set of classes once.

    ``rows`` has band, key, class_id, n_shingles and component.  A bucket of up
    to ``size`` classes stays whole.  A larger one is ``cut``: its largest
    component, ``main``, into n_main blocks and the other classes into n_rest.
    """
    load = F.sum(F.lit(1 / size) + F.col("n_shingles") / (500 * size))
    each = rows.groupBy("band", "key", "component").agg(
        F.count("*").alias("n"), load.alias("load"), F.bit_xor(F.xxhash64("class_id")).alias("members"))
    whole = (each.groupBy("band", "key").agg(
        F.sum("n").alias("n"), F.count("*").alias("parts"), F.sum("load").alias("load"), F.bit_xor("members").alias("members"),
        F.max(F.struct("load", "component")).alias("main"))
        .where(f"parts > 1 and n > {met}"))
    # the same classes often share several bands
    whole = whole.groupBy("members").agg(F.min(F.struct("band", "key", "load", "main")).alias("w")).select("members", "w.*")
    return whole.selectExpr("band", "key", "members", "load", "load > 1 as cut", "main.component as main",
                            "greatest(1, ceil(main.load)) as n_main", "greatest(1, ceil(load - main.load)) as n_rest")


def _blocks(rows: DataFrame, mixed: DataFrame) -> DataFrame:
    """Deal the classes of ``mixed`` buckets into units in which all their pairs meet: unit, class_id, component.

    Each two blocks of a bucket are a unit, but for blocks that both lie in its
    largest component.
    """
    place = "pmod(xxhash64(class_id), {})".format
    return (rows.join(mixed, ["band", "key"])
            .withColumn("block", F.expr(f"""case when not cut then 0 when component = main then n_rest + {place('n_main')}
                else {place('n_rest')} end"""))
            .withColumn("other", F.explode(F.expr("""case when not cut then array(0L)
                when component = main then sequence(0L, n_rest - 1)
                else filter(sequence(0L, n_rest + n_main - 1), x -> x <> block) end""")))
            .select(F.expr("xxhash64(members, least(block, other), greatest(block, other))").alias("unit"), "class_id", "component"))


def _load(mixed: DataFrame) -> float:
    """How many blocks of classes are sent to be compared for the ``mixed`` buckets."""
    return mixed.agg(F.sum(F.expr("case when cut then 2 * n_rest * (n_rest + n_main) else load end"))).first()[0] or 0


def rare_runs(classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Buckets by rare shingles for ``classes`` (class_id, n_shingles, component): band, key and those columns.

    All shingles are put in one order, the rarest first.  Two sets that overlap
    by ``percent`` have their first common shingle so early that enough others
    can follow it in both, and earlier still in the smaller set.  So each set
    enters the buckets of its first shingles only, and a bucket needs a set that
    could be the smaller one.
    """
    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(x.as_buffer(), "i8") for x in batch.column("runs")]
            if runs:
                ids = np.repeat(batch.column("doc_id").to_numpy(), [len(r) for r in runs])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(runs))], ["class_id", "key"])

    every = (sets.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
             .transform(map_batches, flatten, "class_id bigint, key bigint"))
    shared = every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    one = Window.partitionBy("class_id")
    # shingles that no other set holds come first in the order and make no pair
    placed = (every.join(shared, "key")
              .withColumn("follow", F.count("*").over(one) - F.row_number().over(one.orderBy("n", "key")) + 1)
              .join(classes, "class_id").where(f"100 * follow >= {percent} * n_shingles")
              .withColumn("early", F.expr(f"{100 + percent} * follow >= {2 * percent} * n_shingles")))
    least = placed.where("early").groupBy("key").agg(F.min("n_shingles").alias("least"))
    return (placed.join(least, "key").where("early or n_shingles >= least")
            .select(F.lit(0).alias("band"), "key", "class_id", "n_shingles", "component"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the ``sets`` have in common."""
    count = len(sets)
    _, code, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[code] > 1
    row = np.repeat(np.arange(count), [len(s) for s in sets])[shared]
    column = (np.cumsum(n > 1) - 1)[code[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = int(column[-1]) + 1 if len(column) else 0
    step = min(max(1, 4_000_000 // count), max(1, width))
    common = np.zeros((count, count))
    for at in range(0, width, step):
        low, high = np.searchsorted(column, [at, at + step])
        holds = np.zeros((count, step), "f4")
        holds[row[low:high], column[low:high] - at] = 1
        common += holds @ holds.T
    return common


def _linked(units: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of components with classes in one unit whose sets overlap by ``percent``, as far as they join more."""
    def compare(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        component = table["component"].to_numpy()
        own = component.copy()
        runs = [np.frombuffer(x.as_buffer(), "u8") for x in table["runs"]]
        size, common = np.array([len(r) for r in runs]), overlaps(runs)
        near = 100 * common >= percent * (size[:, None] + size - common)
        links = []
        for k in range(len(own)):
            others = np.flatnonzero(near[k] & (own != own[k]))
            while len(others):
                links.append((component[k], component[others[0]]))
                own[own == own[others[0]]] = own[k]
                others = others[own[others] != own[k]]
        if links:
            a, b = np.sort(np.array(links), 1).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = batch.column("unit").to_numpy()
            cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1).tolist(), len(unit)]
            for low, high in zip(cuts, cuts[1:]):
                if held and unit[low] != last:
                    yield from compare(held)
                    held = []
                held.append(batch.slice(low, high - low))
                last = unit[low]
        if held:
            yield from compare(held)

    return (units.join(sets, units.class_id == sets.doc_id).select("unit", "class_id", "component", "runs")
            .repartition("unit").sortWithinPartitions("unit").transform(map_batches, run, "a bigint, b bigint"))


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): node, component.

    Each pass gives a node the smallest label among its neighbours and then
    that label's own, until nothing changes.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/labels{step}")
        labels = spark.read.parquet(f"{folder}/labels{step}")
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        moved = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        if not moved.where("component < old").limit(1).count():
            return labels
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("further"))
        labels = moved.join(roots, moved.component == roots.root, "left").select(
            "node", F.least("component", F.coalesce("further", "component")).alias("component"))
        step += 1


def link_near_duplicates(docs: DataFrame, folder: str, percent: int = 85, rounds: int = 4,
                         block: int = 500) -> DataFrame:
    """Components of the texts of ``docs`` (doc_id, text) whose shingle sets overlap by ``percent``.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    over links, for every row.  Null and empty texts have no shingles and stay
    alone; rows without doc_id are left as they are with a null component;
    other columns are ignored.  ``folder`` takes the intermediate tables.
    ``rounds`` and ``block`` (classes compared at once) change the cost only.
    """
    spark = docs.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = saved(sketch_texts(docs), "sketches")
    classes = saved(sketches.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")),
        "classes")
    bands = F.posexplode(F.array(*(F.xxhash64(F.substring("registers", 2 * ROWS * k + 1, 2 * ROWS))
                                   for k in range(REGISTERS // ROWS))))
    buckets = classes.select("class_id", "n_shingles", bands.alias("band", "key"))
    crowded = buckets.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").select("band", "key")
    buckets = saved(buckets.join(crowded, ["band", "key"]), "buckets")
    least, links, tried, found = percent / 100, None, None, None

    def in_components() -> DataFrame:
        if found is None:
            return buckets.withColumn("component", F.col("class_id"))
        return buckets.join(found, buckets.class_id == found.node, "left").withColumn(
            "component", F.coalesce("component", "class_id")).drop("node")

    for k in range(rounds):
        rows = in_components()
        # the first centre is the smallest id, the same one in many bands; later ones differ by band
        order = F.lit(0) if k == 0 else F.xxhash64("class_id", "band", F.lit(k))
        centres = (rows.groupBy("band", "key").agg(
            F.min(F.struct(order.alias("o"), "class_id", "component")).alias("c"),
            F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select("band", "key", F.col("c.class_id").alias("centre"), F.col("c.component").alias("own")))
        pairs = (rows.join(centres, ["band", "key"]).where("component <> own")
                 .select(F.least("centre", "class_id").alias("a"), F.greatest("centre", "class_id").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = saved(_estimated(pairs, classes, least), f"pairs{k}")
        wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        if k == 0:  # a share of all texts, so it is never small enough to broadcast
            wanted = wanted.hint("merge")
        new = saved(_confirmed(pairs, saved(_sets(docs, wanted), f"sets{k}"), percent), f"links{k}")
        if not new.limit(1).count():
            break
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = new if links is None else links.unionByName(new)
        found = components(links, f"{folder}/round{k}")
    rows = in_components()
    mixed = saved(_mixed(rows, block, met=2), "mixed")  # the centre has met the other one of two
    wide = mixed.where("cut and n_rest > 1")
    units, load = _blocks(rows, mixed), _load(wide)
    sets = saved(_sets(docs, rows.join(mixed, ["band", "key"]).select(F.col("class_id").alias("doc_id")).distinct()), "sets")
    if load:
        scattered = rows.join(wide, ["band", "key"]).select("class_id", "n_shingles", "component").distinct()
        rare = saved(rare_runs(saved(scattered, "scattered"), sets, percent), "rare")
        mixed_rare = saved(_mixed(rare, block), "mixed_rare")
        if _load(mixed_rare) < load:  # either way finds every link
            units = _blocks(rows, mixed.where("not cut or n_rest = 1")).unionByName(_blocks(rare, mixed_rare))
    units = saved(units, "units")
    new = saved(_linked(units, sets, percent), "links")
    if new.limit(1).count():
        if found is not None:
            new = new.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
        found = components(new, f"{folder}/last")
    joined = sketches.join(classes.select("set_id", "class_id"), "set_id", "left")
    if found is not None:
        joined = joined.join(found, joined.class_id == found.node, "left")
    else:
        joined = joined.withColumn("component", F.lit(None).cast("bigint"))
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is the one that stays."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    linked = link_near_duplicates(docs, fresh_run_dir(spark, "near-duplicates"))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
