import numpy as np

from vitalspark.llm import search


def test_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(500, 24)) * 0.3
    vectors[100:120] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [None] * 24, "x"), (902, [float("nan")] * 24, "x"), (903, [0.5] * 3, "x"), (904, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = search.nearest(table, table.where("vec_id % 100 = 0"), k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(vectors * 1024).astype(np.int64)
    assert set(found) == {0, 100, 200, 300, 400}
    for q, hits in found.items():
        score = whole @ whole[q]
        assert hits == [(i, score[i]) for i in sorted(set(range(500)) - {q}, key=lambda i: (-score[i], i))[:10]]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in search.nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 1024 * 512)]
    assert search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_queries_that_are_no_candidates(spark):
    draw = np.random.default_rng(2)
    vectors, asked = draw.normal(size=(300, 8)) * 0.1, draw.normal(size=(40, 8)) * 3
    table = lambda rows, first: spark.createDataFrame([(first + i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = search.nearest(table(vectors, 0), table(asked, 1000), k=3).collect()
    score = np.floor(asked * 1024).astype(np.int64) @ np.floor(vectors * 1024).astype(np.int64).T
    want = {(1000 + q, n + 1, i, score[q, i]) for q in range(40) for n, i in enumerate(sorted(range(300), key=lambda i: (-score[q, i], i))[:3])}
    assert {tuple(r) for r in got} == want
