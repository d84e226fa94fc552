import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from adspend.llm import toxicity
from tests.llm.odd_texts import ODD_TEXTS


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def model(tables):
    docs, labels = tables
    return toxicity.fit_toxicity(docs, labels.where("doc_id % 4 != 1"))


def test_disguised_words_are_restored(model):
    for disguised in ["1d10t", "i.d.i.o.t", "idiiiiot", "!d!0t", "i-d-1-o-t", "idiot", "***IDIOT!!"]:
        assert toxicity.clean_word(disguised.encode(), model.characters) == "idiot", disguised
    assert b"idiot" in toxicity.words_of(b"you i d i o t there")


def test_spaced_and_doubled_words_are_found(model):
    # made-up insults
    for text in ["you are a i d i o t", "y o u i d i o t", "y  o  u   1  d  i  o  t", "you are a m o r o n", "y o u m o r o n",
                 "é i d i o t", "moorron"]:
        assert model.evidence(toxicity.words_of(text.encode()), {}) > 0, text
    for text in ["you are a f r i e n d", "g o o d d a y", "a b c d e f g"]:
        assert model.evidence(toxicity.words_of(text.encode()), {}) == 0, text


def test_restoration_is_the_cheapest_spelling():
    rng = np.random.default_rng(3)
    model = rng.random((28, 28, 28)) * 5
    def spellings(word):  # every way through the lattice, by brute force
        if not word:
            return [("", 0.0)]
        c, run = word[0], len(word) - len(word.lstrip(word[0]))
        letters = [(x, toxicity.SWAP) for x in toxicity.LOOK_ALIKES.get(c, "")]
        letters += [(c, 0.0)] if c.isalpha() else [] if c.isdigit() else [("", toxicity.MARK)]
        return [(x + rest, cost + more + tail) for x, cost in letters
                for k, more in {1: 0.0, **({run: toxicity.REPEAT} if run > 1 else {})}.items()
                for rest, tail in spellings(word[k:])]
    def cost(text, channel):
        codes = [0, 0, *(ord(c) - 96 for c in text), 0]
        return channel + sum(model[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))
    for word in ["a11b", "t0ooo", "x.1.y", "$$s", "ab"]:
        want = min(spellings(word), key=lambda s: cost(*s))[0]
        assert toxicity.restore(word, model.tolist()) == want


def test_unseen_labels_are_predicted(tables, model):
    docs, labels = tables
    held = toxicity.score_toxicity(docs, model).join(labels.where("doc_id % 4 = 1"), "doc_id")
    rows = held.select("toxic", (F.col("toxicity") >= 0.3).cast("int").alias("p")).collect()
    hits = sum(r.toxic and r.p for r in rows)
    print(hits, sum(r.toxic for r in rows), sum(r.p for r in rows))
    assert hits >= 0.75 * sum(r.toxic for r in rows) and hits >= 0.85 * sum(r.p for r in rows)


def test_odd_rows_and_missing_labels(spark, model):
    df = spark.createDataFrame([(t, 1) for t in [*ODD_TEXTS, None, "x", "x"]], "text string, toxicity int")
    rows = toxicity.score_toxicity(df, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 3 and all(0 <= r.toxicity <= 1 for r in rows)
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score_toxicity(docs, none).first().toxicity < 0.3
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0
