"""Distributed ranking equals a window ranking."""

import random

from pyspark.sql import functions as F

from bugscope.operators.ranking import distributed_rank, rank_all, top_per_group


def test_distributed_rank_matches_window(spark):
    rng = random.Random(7)
    # Made-up histogram: one large group, a few small ones and many ties on n.
    data = [("big", f"k{i:05d}", rng.randint(0, 50)) for i in range(3000)]
    data += [(f"g{j}", f"k{i}", rng.randint(0, 3)) for j in range(5) for i in range(j + 1)]
    df = spark.createDataFrame(data, "metric string, key string, n long")
    order = [F.desc("n"), F.asc("key")]
    want = sorted(rank_all(df, ["metric"], order).collect())
    for parts in (1, 3, 16):
        got = sorted(distributed_rank(df, "metric", order, parts).select(*df.columns, "rank").collect())
        assert got == want


def test_global_top_k_is_numbered(spark):
    df = spark.createDataFrame([(f"a{i}", i % 4) for i in range(20)], "assignee string, datasets long")
    top = top_per_group(df, [], [F.desc("datasets"), F.asc("assignee")], 5).collect()
    assert [r["rank"] for r in sorted(top, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]
    assert [r["assignee"] for r in sorted(top, key=lambda r: r["rank"])] == ["a11", "a15", "a19", "a3", "a7"]


def test_distributed_rank_with_payload_and_without_exchange_reuse(spark):
    rows = spark.range(20000).select(
        F.lit("m").alias("metric"), F.pmod(F.xxhash64("id"), F.lit(10**6)).alias("n"), F.col("id").alias("key"), F.repeat(F.lit("x"), 50).alias("payload")
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = distributed_rank(rows, "metric", [F.desc("n"), F.asc("key")], 7).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    ordered = sorted(ranked, key=lambda r: (-r["n"], r["key"]))
    assert [r["rank"] for r in ordered] == list(range(1, 20001))
