import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adspend.llm import byte_bpe
from tests.llm.odd_texts import ODD_TEXTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BPE = byte_bpe.ByteBpe(PATH)
KNOWN = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=BPE.ranks, special_tokens={})


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=8))
def test_ids_equal_the_library_and_decode_to_the_text(texts):
    ids = BPE.encode_many(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [KNOWN.encode_ordinary(t) for t in texts]
    assert BPE.decode_many(ids) == [t.encode() for t in texts]


def test_every_row_round_trips(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD_TEXTS, None, "twin", "twin"])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    got = {r.doc_id: r for r in byte_bpe.encode_and_decode(df, PATH).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        assert bytes(got[doc_id].decoded) == (text or "").encode()
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == KNOWN.encode_ordinary(text or "")
    assert byte_bpe.encode_and_decode(df.limit(0), PATH).count() == 0
