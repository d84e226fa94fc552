import io
import os
import zlib

import numpy as np
import pytest
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adspend.llm import token_files
from tests.llm.odd_texts import ODD_TEXTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32), st.integers(0, 300), st.integers(0, 2**32))
def test_packed_ids_come_back(width, count, seed):
    ids = np.random.default_rng(seed).integers(0, 1 << width, count, dtype="u8")
    assert token_files.unpack_bits(token_files.pack_bits(ids, width), width, count).tolist() == ids.tolist()


def test_random_access_reads_any_range():
    rng = np.random.default_rng(1)
    docs = [(k, rng.integers(0, 50_257, n).astype("<u4").tobytes()) for k, n in enumerate([5, 0, 70_000, 140_000, 1])]
    out = io.BytesIO()
    token_files.write_token_file(out, docs, 16)
    tokens = token_files.TokenFile(pa.BufferReader(out.getvalue()))
    ids = np.frombuffer(b"".join(i for _, i in docs), "<u4")
    for a, b in [(0, 5), (65_530, 65_540), (1_000, 200_000), (9, 9), (210_005, 210_006)]:
        assert (tokens[a:b] == ids[a:b]).all() and len(tokens[a:b]) == b - a


def test_round_trip_in_document_order(spark, tmp_path):
    rows = [(7 * i % 31, t, "x") for i, t in enumerate([*ODD_TEXTS, None, "twin", "twin"])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(4)
    token_files.write_tokens(df, PATH, str(tmp_path / "files")).write.parquet(str(tmp_path / "manifest"))
    got = token_files.read_tokens(spark.read.parquet(str(tmp_path / "manifest")), str(tmp_path / "files")).collect()
    whole, start, want = Tokenizer.from_file(PATH), 0, []
    whole.encode_special_tokens = True
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_table_writes_nothing(spark, tmp_path):
    files = token_files.write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), PATH, str(tmp_path / "f"))
    assert token_files.read_tokens(files, str(tmp_path / "f")).count() == 0


def test_ids_beyond_the_vocabulary_are_an_error():
    token_files.pack_bits(np.array([7], "<u4"), 3)
    with pytest.raises(ValueError):
        token_files.pack_bits(np.array([1, 8], "<u4"), 3)
