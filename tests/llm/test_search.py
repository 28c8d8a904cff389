import numpy as np

from bugscope.llm import search


def brute_force(queries, items, k):
    items = sorted(set(items))
    found = []
    for q, a in sorted(set(queries)):
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in items if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return found


def check(spark, queries, items, k=5):
    frames = [spark.createDataFrame(x, "id long, terms array<long>") for x in (queries, items)]
    got = search.top_inner_products(*frames, k)
    assert sorted(map(tuple, got.collect())) == brute_force([q for q in queries if q[0] is not None and q[1]], [i for i in items if i[0] is not None and i[1]], k)


def test_same_rows_as_brute_force_over_shards(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 300)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 20)
    random = np.random.default_rng(0)
    items = [(i, tuple(map(int, random.integers(-9, 9, 12)))) for i in range(800)]
    check(spark, items[::20], items + items[:40])


def test_pruning_by_bounds_keeps_the_best(monkeypatch):
    monkeypatch.setattr(search, "POSTING_ROWS", 50)
    random = np.random.default_rng(1)
    rows = (random.pareto(1.0, (2000, 30)) * 10).astype(np.int64)
    ids = random.permutation(2000)
    for query, (found, scores) in zip(rows[:20], search.shard_top_k(rows[:20], ids[:20], rows, ids, 7)):
        every = rows @ query
        own = ids[:20][(rows[:20] == query).all(axis=1)][0]
        expected = [(-every[i], ids[i]) for i in range(2000) if ids[i] != own]
        assert list(zip(-scores, found)) == sorted(expected)[:7]


def test_few_ties_nulls_and_empty_tables(spark):
    rows = [(1, (1, 2)), (2, (1, 2)), (3, (1, 2)), (4, (5,)), (None, (9, 9)), (5, None)]
    check(spark, rows[:1], rows)
    check(spark, rows[:1], rows[:1])
    check(spark, [], rows)
    check(spark, rows, [])
