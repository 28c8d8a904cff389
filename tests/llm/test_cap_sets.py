import numpy as np
import pytest

from bugscope.llm.near_vectors import CapFilters, near_vector_groups

WIDTH = 64


def pairs_at(cosine: float, n: int, used: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors in pairs of one cosine, zero after their first ``used`` components."""
    one, other = np.random.default_rng(3).standard_normal((2, n, WIDTH))
    one[:, used:] = other[:, used:] = 0
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return one, cosine * one + (1 - cosine**2) ** 0.5 * other


@pytest.mark.parametrize("rows", [2_000, 200_000, 1_000_000])
@pytest.mark.parametrize("used", [WIDTH, WIDTH // 2])
def test_links_share_a_cap_at_every_table_size(rows, used):
    filters = CapFilters(rows, WIDTH, 0.95)
    shared = np.concatenate([filters.sharing(a, b) for a, b in zip(*(np.split(x, 4) for x in pairs_at(0.951, 4000, used)))])
    assert shared.mean() >= 0.998


def test_links_of_lopsided_vectors_are_counted_once(spark):
    one, other = pairs_at(0.96, 300, WIDTH // 2)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([one, other]))]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 1, i % 300) for i in range(600)}
