"""Quality rules and robust outliers among the texts of one language and source.

Each text gives a few counts.  Texts that pass the plain rules are described by
a vector of transformed statistics, and each language and source has its own
idea of a usual vector: the minimum-covariance-determinant estimate, found by
concentration steps.  A step keeps the rows closest to the current mean in
Mahalanobis distance and takes the mean and covariance of those, so the unusual
texts do not shape the measure that rejects them.

Every step is two aggregates over one small row per text.  Sources with few
texts are pooled with the others of their language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspend.llm.batches import slices, spread, texts_as_bytes
from adspend.session import fresh_run_dir
from adspend.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SPACE, SYMBOLS, CAPITALS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", bytes(range(ord("A"), ord("Z") + 1))

# The vector: each statistic with the least spread that counts as usual, so
# that a statistic which is 0 for most texts does not reject all others.
VECTOR = {
    "x1": ("ln(word_chars / n_words)", 0.08),
    "x2": ("sqrt(n_symbols / n_words)", 0.05),
    "x3": ("sqrt(n_repeat_words / n_words)", 0.15),
    "x4": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "x5": ("sqrt(n_capitals / word_chars)", 0.05),
}
MEDIAN = 4.351  # of the chi-squared distribution with five degrees of freedom


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """How many words of each text lie in a window of three words found more than once in it."""
    size = np.array([len(t) for t in texts])
    words = np.fromiter((hash(w) for t in texts for w in t), "i8", size.sum()).view("u8")
    owner = np.repeat(np.arange(len(texts)), size)
    if len(words) < 3:
        return np.zeros(len(texts), "i8")
    a, b, c = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    windows = (words[:-2] * a ^ (words[1:-1] >> np.uint64(7))) * b + words[2:] * c + owner[2:].astype("u8") * a * c
    inside = np.flatnonzero(owner[:-2] == owner[2:])
    order = inside[np.argsort(windows[inside], kind="stable")]
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(words), bool)
    found = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        again[found + k] = True
    return np.bincount(owner[again], minlength=len(texts))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every row of ``docs`` (doc_id, text, lang, source); a null text has no words."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = texts_as_bytes(batch.column("text"))
            words = [t.split() for t in texts]
            lines = [[x for x in t.split(b"\n") if x.strip(SPACE)] for t in texts]
            ascii_only = [len(t) - len(t.translate(None, SPACE)) for t in texts]
            columns = {
                "n_words": [len(w) for w in words],
                "word_chars": [len(t.decode(errors="replace")) - s for t, s in zip(texts, ascii_only)],
                "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
                "n_dup_lines": [len(x) - len(set(x)) for x in lines],
                "n_repeat_words": repeated_words(words),
                "n_lines": [len(x) for x in lines],
                "n_capitals": [len(t) - len(t.translate(None, CAPITALS)) for t in texts]}
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(v, pa.int64()) for v in columns.values())],
                ["doc_id", "lang", "source", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", *(F.col(c).cast("string") for c in ("text", "lang", "source")))
            .mapInArrow(measure, f"doc_id {kind}, lang string, source string, " + ", ".join(
                f"{c} bigint" for c in (*COUNTS, "n_lines", "n_capitals"))))


def _distance(mean: str = "mean", inverse: str = "inverse") -> str:
    """The squared Mahalanobis distance of a row's vector under a mean and an inverse covariance."""
    gap = [f"({x} - {mean}[{i}])" for i, x in enumerate(VECTOR)]
    d = len(gap)
    return " + ".join(f"{1 if i == j else 2} * {inverse}[{i * d + j}] * {gap[i]} * {gap[j]}"
                      for i in range(d) for j in range(i, d))


def _invert(groups: DataFrame) -> DataFrame:
    """One row per group with moments m0.., p00.. to its mean and inverse covariance."""
    d, floor = len(VECTOR), np.diag([least ** 2 for _, least in VECTOR.values()])

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            mean = frame[[f"m{i}" for i in range(d)]].to_numpy()
            products = np.empty((len(frame), d, d))
            for i in range(d):
                for j in range(i, d):
                    products[:, i, j] = products[:, j, i] = frame[f"p{i}{j}"]
            inverse = np.linalg.inv(products - mean[:, :, None] * mean[:, None, :] + floor)
            yield pd.DataFrame({"lang_group": frame.lang_group, "source_group": frame.source_group,
                                "mean": list(mean), "inverse": list(inverse.reshape(-1, d * d))})

    return groups.mapInPandas(invert, "lang_group string, source_group string, mean array<double>, inverse array<double>")


def usual_texts(rows: DataFrame, folder: str, share: float = 0.75, steps: int = 5) -> DataFrame:
    """Mean, inverse covariance and scale of each group of ``rows`` (lang_group, source_group, x1..).

    Starts from the medians and takes ``steps`` concentration steps, each over
    the ``share`` of a group's rows closest to the estimate before it.
    """
    keys, xs = ["lang_group", "source_group"], list(VECTOR)
    moments = [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)] + [
        F.avg(F.col(a) * F.col(b)).alias(f"p{i}{j}") for i, a in enumerate(xs) for j, b in enumerate(xs) if i <= j]
    middle = rows.groupBy(keys).agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(xs)))
    d = len(xs)
    estimate = middle.select(*keys, F.array(*(f"m{i}" for i in range(d))).alias("mean"), F.array(*(
        F.lit(1 / least ** 2 if i == j else 0.0) for i, (_, least) in enumerate(VECTOR.values()) for j in range(d))).alias("inverse"))
    for step in range(steps + 1):
        estimate.write.parquet(f"{folder}/estimate{step}")  # each step reads the one before
        estimate = rows.sparkSession.read.parquet(f"{folder}/estimate{step}")
        near = rows.join(estimate, keys).withColumn("distance", F.expr(_distance()))
        limit = near.groupBy(keys).agg(F.percentile_approx("distance", 0.5 if step == steps else share, 1000).alias("limit"))
        if step < steps:
            kept = near.join(limit, keys).where("distance <= limit")
            estimate = _invert(kept.groupBy(keys).agg(*moments))
    return estimate.join(limit, keys).select(*keys, "mean", "inverse", (F.col("limit") / MEDIAN).alias("scale"))


def judge_quality(docs: DataFrame, folder: str, min_words: int = 50, max_repeated: float = 0.5,
                  min_rows: int = 200, cutoff: float = 40.0) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` texts have too few words or too many repeated ones.  The
    others are ``kept`` unless their distance, in units in which a usual text's
    median is that of the normal distribution, exceeds ``cutoff``.  Null
    languages and sources are groups of their own; repeated rows count each;
    other columns are ignored.  ``folder`` takes the small intermediate tables.
    """
    spark = docs.sparkSession
    text_statistics(docs).write.parquet(f"{folder}/statistics")
    failed = f"n_words < {min_words} or n_repeat_words > {max_repeated} * n_words"
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    rows = spark.read.parquet(f"{folder}/statistics").withColumn("base_failed", F.expr(failed))
    usable = rows.where("not base_failed")
    large = (usable.groupBy(lang.alias("lang_group"), source.alias("large_source")).agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_rows).drop("n"))
    keyed = (usable.withColumns({"lang_group": lang, "own_source": source} | {x: F.expr(e) for x, (e, _) in VECTOR.items()})
             .join(large, (F.col("own_source") == F.col("large_source")) & (lang == large.lang_group), "left")
             .drop(large.lang_group).withColumn("source_group", F.coalesce("large_source", F.lit("\x00pooled"))))
    estimates = usual_texts(keyed, folder)
    judged = (keyed.join(estimates, ["lang_group", "source_group"])
              .withColumn("kept", F.expr(f"({_distance()}) <= {cutoff} * greatest(scale, 0.2)")))
    columns = ["doc_id", *COUNTS, "base_failed", "kept"]
    return judged.select(columns).unionByName(rows.where("base_failed").withColumn("kept", F.lit(False)).select(columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judge_quality(docs, fresh_run_dir(spark, "quality"))
