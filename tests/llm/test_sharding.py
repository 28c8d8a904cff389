import random
import zlib
from itertools import accumulate, combinations

from pyspark.sql import functions as F

from bugscope.llm import sharding


def least_capacity(sizes, shards):
    """Largest shard of the best of all contiguous partitions."""
    ends = [0, *accumulate(sizes)]
    choices = combinations(range(len(ends)), shards - 1) if shards > 1 else [()]
    return min(max(ends[b] - ends[a] for a, b in zip((0, *cuts), (*cuts, len(sizes)))) for cuts in choices)


def loads(keys, sizes, plan, shards):
    found = [0] * shards
    for key, size in zip(keys, sizes):
        found[sum(key > cut for cut in plan.cuts)] += size
    return found


def test_capacity_is_that_of_the_best_partition(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)  # so that atoms have to be split several times
    monkeypatch.setattr(sharding, "SPLIT_BITS", 3)
    draw = random.Random(3)
    for shards, groups in ((3, 12), (5, 3)):
        keys = sorted(draw.sample(range(1 << 62, (1 << 62) + (1 << 50)), groups - 1)) + [(1 << 63) - 1]
        sizes = [draw.choice([1, 5, 40, 300]) for _ in keys]
        rows = [(k, 1) for k, s in zip(keys, sizes) for _ in range(s)]
        plan = sharding.plan_shards(spark.createDataFrame(rows, "at long, size long"), shards)
        assert plan.capacity == least_capacity(sizes, shards)
        assert max(loads(keys, sizes, plan, shards)) == plan.capacity


def test_no_shard_is_empty_beside_a_large_group(spark):
    keys = [i << 50 for i in range(1, 41)]
    sizes = [10] * 20 + [400] + [10] * 19
    plan = sharding.plan_shards(spark.createDataFrame(list(zip(keys, sizes)), "at long, size long"), 8)
    assert plan.capacity == 400
    found = loads(keys, sizes, plan, 8)
    assert max(found) == 400 and min(found) >= 30


def test_rows_have_gapless_slots_and_copies_stay_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TILE_ROWS", 5)
    texts = [None, "", "é ü", "same", "x" * 3000, *["same"] * 20, *[f"text {i}" for i in range(60)]]
    ids = [None, *range(1, len(texts))]
    docs = spark.createDataFrame([(i, t, i) for i, t in zip(ids, texts)], "doc_id long, text string, slot long")
    rows = sharding.shard_texts(docs, 4).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(map(str, ids))
    by_id = {r.doc_id: r for r in rows}
    for i, text in zip(ids, texts):
        data = (text or "").encode()
        assert (by_id[i]["size"], by_id[i].text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert len({by_id[i].shard for i, t in zip(ids, texts) if t == "same"}) == 1
    assert by_id[None].shard == by_id[1].shard
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert set(rows) == set(sharding.shard_texts(docs.orderBy(F.desc("doc_id")), 4).collect())


def test_without_rows_nothing_is_returned(spark):
    assert sharding.shard_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
