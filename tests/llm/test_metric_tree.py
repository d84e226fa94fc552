import numpy as np

from adspend.llm import metric_tree


def plain(rows, ids, k=5):
    for own in ids:
        scores = sorted((-int(np.dot(rows[own], v)), other) for other, v in rows.items()
                        if other != own and len(v) == len(rows[own]))
        yield from ((own, r + 1, other, -score) for r, (score, other) in enumerate(scores[:k]))


def test_results_equal_all_products(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 60, (6, 8))
    vectors = [np.floor(centres[rng.integers(6)] + rng.normal(0, 9, 8)) for _ in range(700)]
    vectors += [vectors[3]] * 300 + [np.zeros(8)] * 3 + [np.array([1.0, 2.0]), np.array([3.0, -1.0])]
    rows = {int(i): v for i, v in zip(rng.permutation(len(vectors)), vectors)}
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in rows.items()] + [(None, [1.0], 1), (5000, [], 1), (5001, None, 1)],
                               "vec_id bigint, vector array<double>, rank int")
    asked = df.where("vec_id % 25 = 0 or size(vector) = 2")
    got = metric_tree.top_inner_products(df, asked, shard_rows=300).collect()
    ids = [i for i in rows if i % 25 == 0 or len(rows[i]) == 2]
    assert sorted(map(tuple, got)) == sorted(plain(rows, ids))
    assert metric_tree.top_inner_products(df.limit(0), asked).count() == 0


def test_search_skips_most_vectors_of_other_clusters():
    rng = np.random.default_rng(1)
    vectors = np.floor(np.repeat(rng.normal(0, 200, (20, 16)), 100, 0) + rng.normal(0, 3, (2000, 16)))
    tree, seen = metric_tree.MetricTree(np.arange(2000), vectors), []
    class Counted(np.ndarray):
        def __getitem__(self, rows):
            seen.append(np.size(rows))
            return np.asarray(self)[rows]
    tree.vectors = vectors.view(Counted)
    tree.search(0, vectors[0], 5)
    assert sum(seen) < 1000
