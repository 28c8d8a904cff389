import numpy as np

from bugscope.llm import near_vectors


def test_links_and_groups_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 20)
    random = np.random.default_rng(3)
    centres = random.standard_normal((30, 24))
    near = np.repeat(centres, 10, axis=0) + random.standard_normal((300, 24)) * 0.12
    hot = np.tile(random.standard_normal(24), (120, 1)) + random.standard_normal((120, 24)) * 0.15
    rows = np.concatenate([near, hot, hot[:15], random.standard_normal((200, 24))])
    ids = random.permutation(len(rows))
    frame = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vector_groups(frame).collect()}

    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    low = near_vectors.local_components(linked, ids)
    found = sum(r.n_links for r in got.values())
    assert 0.98 * linked.sum() <= found <= linked.sum()
    assert np.mean([got[i].component_id == c for i, c in zip(ids, low)]) > 0.98
    assert all(got[i].n_links <= n and got[i].kept == (got[i].component_id == i) for i, n in zip(ids, linked.sum(axis=1)))


def test_vectors_that_link_with_nothing_and_copies(spark):
    nan = float("nan")
    rows = [(1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, []), (9, [1.0, 2.0]), (8, [1.0, 2.0]), (7, [2.0, 4.0]), (6, [-1.0, -2.0]), (None, [1.0, 2.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, links string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_groups(frame).collect()}
    alone = {i: (0, i, True) for i in (1, 2, 3, 4, 5, 6, None)}
    assert got == alone | {9: (2, 7, False), 8: (2, 7, False), 7: (2, 7, True)}
    assert near_vectors.near_vector_groups(frame.where("false")).count() == 0
