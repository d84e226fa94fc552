"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and the documents that the stage
before it kept, and returns documents again; the last returns the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspend.llm import near_duplicates, packing, repeats, secret_scan, toxicity
from adspend.llm.batches import spread
from adspend.session import fresh_run_dir
from adspend.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose restored words are likely toxic."""
    docs = spread(docs)
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.3").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat an id and its text one stays.  Rows without an id are
    not linked to others; of those with equal texts one stays.
    """
    linked = near_duplicates.link_near_duplicates(spread(docs), fresh_run_dir(spark, "near-duplicates"), percent=80)
    kept = docs.join(linked.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once; other texts stay as they are."""
    cut = repeats.remove_repeats(spread(docs), fresh_run_dir(spark, "repeats"))
    # a cut can leave part of a character, which is dropped with it
    rest = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    redacted = secret_scan.redact_secrets(spread(docs))
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), F.col("n_chars"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack_documents(spread(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each over the written result of the one before."""
    folder = fresh_run_dir(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
