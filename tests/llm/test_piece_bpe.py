"""SentencePiece encoding and decoding against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from adspend.llm import piece_bpe
from tests.llm.odd_texts import ODD_TEXTS

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def model():
    return piece_bpe.PieceBpe(MODEL, max_words=200, max_pairs=200)  # small enough to forget and learn again


def test_random_texts_encode_as_in_the_library(library, model):
    rng = random.Random(3)
    pieces = list(model.ids)
    letters = " ▁ \n\t\rabcdeAB'.,0123é한\U0001f600ـthe ing\x00　"
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 6))) for _ in range(3000)]
    texts += ["ab" * 30_000, " " * 1000 + "x" + " " * 999, "\n" * 500]
    for text in texts:
        ids = library.encode(text)
        assert np.frombuffer(model.encode(text), "<u4").tolist() == ids
        assert model.decode(model.encode(text)).decode() == library.decode(ids)


def test_any_ids_decode_as_in_the_library(library, model):
    rng = random.Random(4)
    for _ in range(3000):  # control tokens and bytes that are no characters included
        ids = [rng.randrange(rng.choice([10, 259, 32000])) for _ in range(rng.randrange(8))]
        assert model.decode(np.array(ids, "<u4").tobytes()).decode() == library.decode(ids)


def test_rows_keep_their_ids_and_texts(spark, library):
    rows = [(k, t, 1) for k, t in enumerate(ODD_TEXTS)] + [(0, ODD_TEXTS[0], 2), (None, "no id", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    got = sorted((r.doc_id or -1, r.ids, r.decoded) for r in piece_bpe.encode_and_decode(docs, MODEL).collect())
    want = sorted((k or -1, library.encode(t or ""), library.decode(library.encode(t or ""))) for k, t, _ in rows)
    assert got == want
    assert piece_bpe.encode_and_decode(docs.limit(0), MODEL).count() == 0


def test_digests_of_the_sample_documents(spark, sf0001, library):
    import hashlib
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = piece_bpe.piece_bpe_round_trip(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
