import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from adspend.llm import packing
from adspend.llm.encoding import tokenizer_encoder
from tests.llm.odd_texts import ODD_TEXTS as ODD

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name,drops", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_word_by_word_ids_equal_whole_text_ids(name, drops):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    got = tokenizer_encoder(path, drops).encode([t.encode() for t in ODD])
    for text, ids in zip(ODD, got):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:40])


def test_sequences_are_full_and_hold_each_token_once():
    rng = np.random.default_rng(5)
    pieces = [(d, 0, int(n)) for d, n in enumerate(rng.integers(1, 65, 500))]
    sequences = packing.balance(pieces, 64)
    assert [sum(n for _, _, n in s) for s in sequences[:-1]] == [64] * (len(sequences) - 1)
    held = sorted((d, s + k) for q in sequences for d, s, n in q for k in range(n))
    assert held == sorted((d, k) for d, _, n in pieces for k in range(n))
    cut = list(packing.powers_of_two([(1, 0, 40), (2, 5, 7)]))
    assert [sum(n for _, _, n in s) for s in cut] == [32, 8, 4, 2, 1]


def test_only_documents_that_fit_nowhere_are_cut():
    rng = np.random.default_rng(2)
    pieces = [(d, 0, int(n)) for d, n in enumerate(np.clip(rng.lognormal(5, 1.2, 4000), 1, 2048))]
    sequences = packing.balance(pieces, 2048)
    held = [d for s in sequences for d, _, _ in s]
    assert sum(n > 1 for n in Counter(held).values()) < 20


def test_pieces_cover_every_document(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, "again and again " * 900, None, "twin", "twin"])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, sequence_id string").repartition(3)
    got = packing.pack_documents(df, PATH, capacity=256, group_sequences=2).collect()
    whole = Tokenizer.from_file(PATH)
    whole.encode_special_tokens = True
    for doc_id, text, _ in rows:
        own = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.doc_tokens == len(ids) for r in own)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    for sequence in {r.sequence_id for r in got}:
        own = sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        total = sum(r.length for r in own)
        assert total == 256 or total & (total - 1) == 0


def test_empty_table_gives_no_rows(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), PATH).count() == 0
