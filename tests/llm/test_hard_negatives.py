import numpy as np
import pytest

from bugscope.llm import hard_negatives as mining


def brute_force(anchors, rows, k=5):
    found = set()
    for own, label, terms in anchors:
        scored = sorted((-sum(a * b for a, b in zip(terms, t)), i, lab) for i, lab, t in rows if i != own)
        for positive, i, _ in [x for x in scored if x[2] == label][:k]:
            near = [x for x in scored if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive][:k]
            found |= {(own, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(near, 1)}
    return found


def check(spark, anchors, rows, more=()):
    frame = lambda x: spark.createDataFrame([(*r, "other") for r in x], "id long, label int, terms array<long>, score string")
    got = [tuple(r) for r in mining.hard_negatives(frame([*anchors, *more]), frame([*rows, *more])).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(anchors, rows)
    return got


@pytest.mark.parametrize("scale", [6, 1 << 28])
def test_same_rows_as_brute_force_over_shards(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "SHARD_ROWS", 150)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 8)
    random = np.random.default_rng(5)
    centres = random.integers(-scale, scale, (12, 20))
    rows = [(i, int(random.integers(3)), [int(x) for x in centres[i % 12] + random.integers(-2, 3, 20)]) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(30)]  # ties
    assert check(spark, rows[::25], rows)


def test_index_finds_every_row_above_any_threshold():
    random = np.random.default_rng(6)
    vectors = np.round(random.pareto(1.0, (500, 30)) * 10 * random.choice([-1, 1], (500, 30)))
    index = mining.NormIndex(vectors)
    for query in vectors[:20]:
        scores = vectors @ query
        search = index.search(query)
        for least in (*np.quantile(scores, [1, 0.99, 0.3]), 0, scores.min(), -np.inf):
            rows, found = search(least)
            assert rows.tolist() == np.flatnonzero(scores >= least).tolist() and (found == scores[rows]).all()


def test_odd_rows(spark):
    rows = [(1, 0, [3, 1]), (2, 0, [3]), (3, 1, [3, 0, 5]), (4, 1, [2, 2]), (5, 1, [-9, 0]), (6, 0, []), (7, 2, [0, 0])]
    nulls = [(None, 0, [9, 9]), (8, None, [9, 9]), (9, 1, None), (3, 1, [3, 0, 5]), (3, 2, [0])]
    assert check(spark, rows, rows, nulls)
    assert check(spark, [], rows) == check(spark, rows[:1], []) == []
