from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bugscope.llm.mixing import capped_targets, draw_mix, drawn_count, plan_mix, repeating_weights, running_total, shard_quotas, with_shards, word_count


def test_targets_share_again_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, None: 400, "e": 0}
    weights = {"a": 5, "b": 1, "c": 2, None: 1, "e": 3}
    rows = [(s, n, weights[s]) for s, n in sizes.items()]
    got = {r.source: r.target for r in capped_targets(spark.createDataFrame(rows, "source string, source_size long, weight int"), 3.0).collect()}
    full, total = set(), sum(sizes.values())
    while True:
        share = (total - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and weights[s] * share > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert got == pytest.approx({s: 3 * n if s in full else weights[s] * share for s, n in sizes.items()})


def quota_table(spark, quota, shards):
    """Blocks by shard and source."""
    rows = spark.createDataFrame(list(quota.items()), "source string, quota long")
    table = {(r.shard, r.source): r.n for r in shard_quotas(rows, shards).collect()}
    return np.array([[table.pop((shard, source), 0) for source in quota] for shard in range(shards)])


def test_shards_get_their_exact_share_of_blocks(spark):
    quota = {"a": 400, "b": 3, "c": 0, None: 97, "d": 141}
    counts = quota_table(spark, quota, 7)
    assert counts.sum(axis=0).tolist() == list(quota.values())
    assert max(abs(counts.sum(axis=1) - sum(quota.values()) / 7)) < 2
    assert all(35 < n < 80 for n in counts[:, 0])


def test_many_shards_and_sources(spark):
    quota = {"hot": 12_000} | {f"site {i}": 1 + i % 3 for i in range(3000)}
    counts = quota_table(spark, quota, 600)
    assert counts.sum(axis=0).tolist() == list(quota.values())
    assert counts.sum(axis=1).min() >= 29 and counts.sum(axis=1).max() <= 31
    # 30 of 18,000 blocks, of which 12,000 are hot.
    assert abs(counts[:, 0].std() - (30 * 2 / 3 * 1 / 3) ** 0.5) < 0.4


@pytest.mark.parametrize("n, others, free", [(5, 7, 6), (1, 0, 1), (3, 40, 0), (4, 2, 6), (90_000, 210_000, 150_000)])
def test_draws_follow_the_urn(spark, n, others, free):
    chances = spark.range(2000).select(((F.col("id") + 0.5) / 2000).alias("chance"))
    long = lambda x: F.lit(x).cast("long")
    got = np.array([r[0] for r in chances.select(drawn_count(long(n), long(others), long(free), F.col("chance"))).collect()])
    every = n + others
    mean, spread = free * n / every, (free * n / every * others / every * (every - free) / max(every - 1, 1)) ** 0.5
    assert got.min() >= max(0, free - others) and got.max() <= min(n, free)
    assert got.mean() == pytest.approx(mean, abs=0.01 + spread / 100) and got.std() == pytest.approx(spread, rel=0.03)


def test_running_totals_by_source(spark):
    rows = [(s, i, i * 7 % 5) for s in ("a", None) for i in range(50)]
    got = running_total(spark.createDataFrame(rows, "source string, i int, n int"), "n", F.floor(F.col("i") / 8), "i").collect()
    assert sorted((r.i, r.before) for r in got) == sorted((i, sum(j * 7 % 5 for j in range(i))) for _, i, _ in rows)


def sample(spark):
    random = np.random.default_rng(8)
    rows = [(i, ["hot", "hot", "hot", "b", "c", None, "tiny"][random.integers(0, 7) if i > 5 else 6], int(random.pareto(2) * 200)) for i in range(3000)]
    rows = [(i, s if s != "tiny" or i <= 5 else "c", n + 50 * (i <= 5)) for i, s, n in rows]
    return rows, spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, source string, size long, target string")


def test_sources_meet_their_targets_and_reruns_agree(spark):
    rows, sized = sample(spark)
    run = lambda: sorted((r.doc_id, r.source, r.size, r.source_size, r.target, tuple(r.shards)) for r in with_shards(sized, plan_mix(sized, repeating_weights(sized), shard_words=20_000)).collect())
    got = run()
    assert [(r[0], r[1], r[2]) for r in got] == sorted(rows) and got == run()
    taken, sizes, targets, load = Counter(), Counter(), {}, Counter()
    for _, source, size, source_size, target, shards in got:
        assert len(shards) <= 3
        taken[source] += size * len(shards)
        sizes[source] += size
        targets[source] = target, source_size
        load.update({s: size * n for s, n in Counter(shards).items()})
    for source, (target, source_size) in targets.items():
        assert source_size == sizes[source] and abs(taken[source] - target) < 100
    assert len(load) == round(sum(sizes.values()) / 20_000) and all(8_000 < n < 40_000 for n in load.values())


def test_copies_are_drawn_with_all_columns(spark):
    _, sized = sample(spark)
    mixed = with_shards(sized.withColumn("extra", F.lit(1)), plan_mix(sized, repeating_weights(sized), shard_words=50_000))
    expected = Counter({r.doc_id: len(r.shards) for r in mixed.collect() if r.shards})
    drawn = draw_mix(mixed).collect()
    assert Counter(r.doc_id for r in drawn) == expected and drawn[0].extra == 1
    by_shard = defaultdict(list)
    for r in drawn:
        by_shard[r.shard].append(r.doc_id)
    assert all(ids != sorted(ids) for ids in by_shard.values())


def test_empty_and_odd_tables(spark):
    texts = spark.createDataFrame([(None, None), ("a b\tc\x0b\nd e", "s"), ("", None)], "text string, source string")
    assert [r[0] for r in texts.select(word_count(F.col("text"))).collect()] == [0, 4, 0]
    nothing = spark.createDataFrame([(1, None, 0), (None, "a", 0), (None, "a", 0)], "doc_id long, source string, size long")
    for rows, n in ((nothing, 3), (nothing.where("false"), 0)):
        assert len(with_shards(rows, plan_mix(rows, repeating_weights(rows))).collect()) == n
