import re

import numpy as np

from adspend.llm import near_duplicates
from tests.llm.odd_texts import ODD_TEXTS


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows, percent=85):
    sets, root = {d: plain_set(t) for d, t in rows}, {d: d for d, _ in rows}
    def find(d):
        return d if root[d] == d else find(root[d])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in sets}


def test_components_equal_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(4)
    texts = [*ODD_TEXTS, None, "One two", "one  TWO", "one two three"]
    for base in range(12):  # families of made-up texts, each a few edits from another
        words = [f"w{x}" for x in rng.integers(0, 5000, rng.integers(20, 600))]
        for _ in range(14):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                for at in rng.integers(0, len(words), max(1, len(words) // 150)):
                    words[at] = f"e{rng.integers(0, 9999)}"
    rows = [(int(d), t) for d, t in zip(rng.permutation(len(texts)), texts)]
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, component string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_near_duplicates(df, str(tmp_path)).collect()}
    assert got == plain_components(rows)


def edited(rng, words, changes):
    words = list(words)
    for at in rng.choice(len(words), changes, replace=False):
        words[at] = f"e{rng.integers(0, 1 << 40)}"
    return " ".join(words)


def test_copies_that_only_their_original_links(spark, tmp_path):
    rng = np.random.default_rng(6)
    words = [f"w{x}" for x in rng.integers(0, 1 << 40, 200)]
    # a made-up original and copies edited in different places, each at least 90 % like it
    texts = [*(edited(rng, words, 2) for _ in range(400)), " ".join(words)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicates.link_near_duplicates(df, str(tmp_path)).collect()} == {0}


def test_large_buckets_are_compared_in_blocks(spark, tmp_path):
    rng = np.random.default_rng(9)
    words = [f"w{x}" for x in rng.integers(0, 1 << 40, 200)]
    rows = [(d, edited(rng, words, 2)) for d in range(120)]  # made-up copies; few of them are near each other
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    linked = near_duplicates.link_near_duplicates(df, str(tmp_path), rounds=1, block=30)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in linked.collect()} == plain_components(rows)


def with_template(rng, count):
    """Made-up texts of 200 words that share a template: four in five of their shingles are common."""
    words = [f"w{x}" for x in rng.integers(0, 1 << 40, 200)]
    at = rng.choice(10, 1)[0] + 2
    return [" ".join(f"u{rng.integers(0, 1 << 40)}" if at <= k < at + 36 else w for k, w in enumerate(words))
            for _ in range(count)]


def test_texts_that_share_a_template_are_not_all_compared(spark, tmp_path):
    rng = np.random.default_rng(12)
    texts = with_template(rng, 300)
    texts += [edited(rng, texts[k].split(), 1) for k in range(0, 300, 20)]  # near copies of some
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    linked = near_duplicates.link_near_duplicates(df, str(tmp_path), rounds=1, block=20)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in linked.collect()} == plain_components(list(enumerate(texts)))
    assert spark.read.parquet(f"{tmp_path}/scattered").count() > 200  # they share crowded buckets
    assert spark.read.parquet(f"{tmp_path}/units").count() < 100


def test_rare_shingles_bring_all_near_pairs_together(spark, tmp_path):
    rng = np.random.default_rng(13)
    base = rng.integers(0, 1 << 62, 400, "u8")
    sets = []  # made-up sets of different sizes around a common core
    for _ in range(150):
        core = rng.choice(base[:120], rng.integers(90, 120), replace=False)
        sets.append(np.unique(np.concatenate([core, rng.choice(base[120:], rng.integers(0, 12), replace=False)])))
    stored = spark.createDataFrame([(k, s.tobytes()) for k, s in enumerate(sets)], "doc_id bigint, runs binary")
    classes = spark.createDataFrame([(k, len(s), k) for k, s in enumerate(sets)],
                                    "class_id bigint, n_shingles bigint, component bigint")
    for percent in (80, 85):
        held = {}
        for r in near_duplicates.rare_runs(classes, stored, percent).collect():
            held.setdefault(r.class_id, set()).add(r.key)
        near = [(a, b) for a in range(150) for b in range(a)
                if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
        assert near and all(held[a] & held[b] for a, b in near)


def test_estimate_follows_the_similarity():
    rng = np.random.default_rng(8)
    for share in (0.2, 0.5, 0.9):
        found = []
        for _ in range(60):
            runs = rng.integers(0, 1 << 63, 1000, "u8")
            common = int(1000 * share)
            a, b = runs[:(1000 + common) // 2], runs[(1000 - common) // 2:]
            found.append((near_duplicates.sketch(a) == near_duplicates.sketch(b)).mean())
        assert abs(np.mean(found) - share) < 0.03


def test_empty_and_unnamed_rows(spark, tmp_path):
    df = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id bigint, text string")
    assert [r.n_shingles for r in near_duplicates.link_near_duplicates(df, str(tmp_path / "a")).collect()] == [1, 1]
    assert near_duplicates.link_near_duplicates(df.limit(0), str(tmp_path / "b")).count() == 0
