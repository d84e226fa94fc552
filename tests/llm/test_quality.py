import os
import re
from collections import Counter

import numpy as np

from adspend.llm import quality
from tests.llm.odd_texts import ODD_TEXTS


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_count(spark, tmp_path):
    texts = [*ODD_TEXTS, None, "a b c a b c", "x x x x", "l 1\nl 1\n l 1\n\n\n \n", "#*$%&|<> é日", "a b\nc a b\nc d"]
    rows = [(i, t, None if i % 3 else "en", None, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept string")
    got = {r.doc_id: r for r in quality.judge_quality(df, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        want = plain_counts(text)
        assert tuple(got[doc_id][c] for c in quality.COUNTS) == want, repr(text and text[:40])
        assert got[doc_id].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert quality.judge_quality(df.limit(0), str(tmp_path / "none")).count() == 0


def test_estimate_is_not_drawn_by_outliers(spark, tmp_path):
    rng = np.random.default_rng(2)
    usual, odd = rng.normal(1, 0.5, (900, 5)), rng.normal(9, 0.1, (150, 5))
    rows = [("en", "s", *map(float, x)) for x in [*usual, *odd]]
    df = spark.createDataFrame(rows, "lang_group string, source_group string, " + ", ".join(f"{x} double" for x in quality.VECTOR))
    found = quality.usual_texts(df, str(tmp_path)).first()
    assert np.abs(np.array(found["mean"]) - 1).max() < 0.15


def test_low_quality_texts_are_rejected_and_others_kept(spark, tmp_path):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), str(tmp_path))
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed").collect()
    kept = {q: np.mean([r.kept for r in rows if r.quality == q]) for q in (0, 1)}
    print(kept)
    assert kept[1] > 0.97 and kept[0] < 0.1
