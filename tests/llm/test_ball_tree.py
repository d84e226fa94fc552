"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from adspend.llm import ball_tree
from adspend.session import fresh_run_dir
from tests.llm.odd_texts import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k=20):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    count, length = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    for item, text in items:
        asked, scores = terms(text), []
        for doc, own, n in held:
            m = 75 + 25 * n * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m))
                        for t in asked if t in own)
            if score and doc is not None:
                scores.append((-score, doc))
        yield from ((item, r + 1, doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:k]))


def test_ranks_equal_scoring_everything(spark):
    rng = random.Random(8)
    words = ["w%d" % int(rng.paretovariate(0.7)) for _ in range(400)] + ["É", "İx", "日本", "The"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=n))
    docs = [(k, text(rng.randrange(1, 60))) for k in range(900)]
    docs += [(1000 + k, docs[5][1]) for k in range(200)] + [(2000 + k, t) for k, t in enumerate(ODD_TEXTS)]
    docs += [(None, docs[5][1]), (3000, None), (7, docs[7][1])]
    items = [(k, text(rng.randrange(1, 30))) for k in range(40)] + [(40, docs[5][1]), (41, ""), (42, None), (43, "zzz"), (3, "w1 w1 w2")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (200_000, 1_000):
        got = ball_tree.rank_documents(frame, asked, fresh_run_dir(spark, "test"), block_bytes=block).collect()
        assert sorted(map(tuple, got)) == sorted(plain(docs, items))
    assert ball_tree.rank_documents(frame.limit(0), asked, fresh_run_dir(spark, "test")).count() == 0
    assert ball_tree.rank_documents(frame, asked.limit(0), fresh_run_dir(spark, "test")).count() == 0


def test_search_leaves_out_balls_that_cannot_score():
    rng = np.random.default_rng(2)
    rows = [np.sort(rng.choice(20, 5, replace=False)) + 20 * (k % 30) for k in range(6000)]  # 30 topics with terms of their own
    term, start = np.concatenate(rows), 5 * np.arange(6000)
    value = rng.integers(1, 1000, len(term))
    tree = ball_tree.BallTree(np.arange(6000), start, term, value, np.ones(600))
    leaves = [k for k, b in enumerate(tree.below) if isinstance(b, tuple)]
    seen = []

    class Watched(list):
        def __getitem__(self, k):
            seen.append(k)
            return list.__getitem__(self, k)

    tree.below = Watched(tree.below)
    question, best = np.zeros(600, "i8"), []
    question[:20] = 100
    tree.search(question, 20, best)
    scores = np.add.reduceat(value * question[term], start)
    assert sorted(best, reverse=True) == sorted(((int(s), -k) for k, s in enumerate(scores)), reverse=True)[:20]
    assert len({k for k in seen if k in leaves}) < len(leaves) / 4
