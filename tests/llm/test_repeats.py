from collections import Counter

import numpy as np

from adspend.llm import repeats
from tests.llm.odd_texts import ODD_TEXTS


def plain_cut(texts, length=200):
    starts = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if starts[t[k:k + length]] > 1:
                gone[k:k + length] = True
        yield bytes(b for b, g in zip(t, gone) if not g), int(gone.sum()), int((np.diff([0, *gone]) == 1).sum())


def test_removed_bytes_equal_a_plain_search(spark, tmp_path):
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("abcdé"), 4))
    shared = [" ".join(word() for _ in range(n)) for n in (39, 40, 41, 60, 150, 300)]
    texts = [*(t for t in ODD_TEXTS if len(t) < 5000), None]
    for k in range(60):  # made-up texts that share passages, whole or in part
        parts = [" ".join(word() for _ in range(rng.integers(0, 80))) for _ in range(3)]
        passage = shared[rng.integers(len(shared))]
        parts.insert(1, passage[rng.integers(0, 60):len(passage) - rng.integers(0, 60)])
        texts.append("|".join(parts))
    texts += [texts[-1], texts[-2], "xyz " * 120, "lonely " + "pq" * 101, "k" * 200, "m" * 201]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, n_spans string").repartition(3)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(df, str(tmp_path)).collect()}
    for (doc_id, text, _), want in zip(rows, plain_cut([(t or "").encode() for t in texts])):
        assert got[doc_id] == want, (doc_id, repr(text and text[:60]), got[doc_id][1:], want[1:])


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    df = spark.createDataFrame([(1, "q" * 150 + "r" * 100)] * 2 + [(None, None)], "doc_id bigint, text string")
    assert sorted(r.n_removed for r in repeats.remove_repeats(df, str(tmp_path / "a")).collect()) == [0, 250, 250]
    assert repeats.remove_repeats(df.limit(0), str(tmp_path / "b")).count() == 0
