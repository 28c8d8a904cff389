"""Mixing sources to target weights, in SQL functions only.

Every source's documents are dealt by a hash into pieces, and neighbouring pieces
form blocks of about equal length. A source gives whole passes over its blocks and a
part of one more. How many of each source's blocks go to which output shard is drawn
by a tree: each node splits its counts between its two halves as if blocks were drawn
from an urn without replacement, so every shard gets its exact share of all blocks and
a random, fair share of each source. Only counts pass through the tree; documents move
once, to their shards. Shards and pieces keep their size, so their number grows with
the documents, and a source's pieces and blocks are numbered in many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.llm.components import stored

#: Words of an output shard unless stated, and blocks of an average shard.
SHARD_WORDS, SHARD_BLOCKS = 4_000_000, 32
#: Documents of an average piece, and words beyond a source's last full piece to fill the rest from; longer documents have pieces of their own.
PIECE_DOCUMENTS, FILL_WORDS = 32, 50_000
#: Rows of a source that are numbered in one task, about.
RUN_ROWS = 4096
#: Levels of the tree that one task splits before its nodes are spread, and sources that are listed in one step.
TOP_LEVELS, LISTED = 8, 1000
#: Random orders in which the rest is tried to be filled.
ORDERS = 16

_EACH = ["source_size", "short_size", "target", "passes", "rest", "blocks"]


def word_count(text: Column) -> Column:
    """Words between blanks (space, tab to carriage return); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target``: shares of all words by weight, none above ``most`` times its source's.

    ``sources`` has source, source_size and weight, one row each; they are ordered in one
    task. What a source can't take is shared again by weight. A share per unit of weight
    is right when the sources that it fills up are just those counted as full; taking
    sources as full in the order of cap per weight, that is where the share is highest.
    """
    cap = F.col("source_size") * F.lit(most)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, since = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    share = sources.withColumn("_share", left / F.sum("weight").over(since))
    return share.withColumn("target", F.least(cap, F.col("weight") * F.max("_share").over(everything))).drop("_share")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def drawn_count(n: Column, others: Column, free: Column, chance: Column) -> Column:
    """How many of ``free`` places go to a source with ``n`` blocks when it shares the urn with ``others``.

    Inverts the hypergeometric distribution at ``chance`` (0 to 1). Counts more than ten
    standard deviations from the mean, and ten more, are left out: their chance is below
    what a double can add to the rest.
    """
    every = (n + others).cast("double")
    mean = free * n / every
    spread = 10 * F.sqrt(mean * (others / every) * ((every - free) / F.greatest(every - 1, F.lit(1.0)))) + 10
    first = F.greatest(F.lit(0), free - others, F.floor(mean - spread))
    last = F.least(n, free, F.ceil(mean + spread))
    urn = F.struct(*(c.cast("double").alias(k) for k, c in {"n": n, "others": others, "free": free, "chance": chance}.items()), first.alias("first"), last.alias("last"))

    def choose(u: Column) -> Column:
        counts = F.sequence(u["first"], u["last"])
        next_weight = lambda w, x: w * (u["n"] - x) * (u["free"] - x) / ((x + 1) * (u["others"] - u["free"] + x + 1))
        walk = lambda w, total, at: F.struct(w.alias("weight"), total.alias("total"), at.alias("at"))
        start = walk(F.lit(1.0), F.lit(0.0), u["first"])
        everything = F.aggregate(counts, start, lambda s, x: walk(next_weight(s["weight"], x), s["total"] + s["weight"], x), lambda s: s["total"])
        reach = lambda limit: F.aggregate(
            counts,
            start,
            lambda s, x: F.when(s["total"] <= limit, walk(next_weight(s["weight"], x), s["total"] + s["weight"], x)).otherwise(s),
            lambda s: s["at"],
        )
        return bound(everything * u["chance"], reach)

    return bound(urn, choose)


def split_counts(counts: Column, share: Column, node: Column) -> Column:
    """Blocks of each source that go to the left when ``share`` of all blocks are drawn from an urn.

    Sources are met one by one; each gets its part of the places still free on the left,
    drawn against all blocks still to come. That gives the multivariate hypergeometric
    distribution and fills the left exactly.
    """
    urn = lambda left, free, taken: F.struct(left.alias("left"), free.alias("free"), taken.alias("taken"))

    def source(state: Column, n: Column) -> Column:
        chance = F.pmod(F.xxhash64(node, state["left"]), F.lit(1 << 40)) / float(1 << 40)
        drawn = drawn_count(n, state["left"] - n, state["free"], chance)
        return bound(drawn, lambda x: urn(state["left"] - n, state["free"] - x, F.array_append(state["taken"], x)))

    def part(state: Column, some: Column) -> Column:
        each = F.aggregate(some, urn(state["left"], state["free"], F.array().cast("array<bigint>")), source)
        return bound(each, lambda e: urn(e["left"], e["free"], F.array_append(state["taken"], e["taken"])))

    # Appending copies the list, so long lists are made of shorter ones.
    parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(counts) / LISTED).cast("int")), lambda i: F.slice(counts, i * LISTED + 1, LISTED))
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda sofar, n: sofar + n)
    start = lambda all_: urn(all_, F.round(all_ * share).cast("long"), F.array().cast("array<array<bigint>>"))
    return bound(total, lambda all_: F.aggregate(parts, start(all_), part, lambda state: F.flatten(state["taken"])))


def shard_quotas(counts: DataFrame, shards: int) -> DataFrame:
    """Blocks of each source that each shard gets: shard, source and n, above 0.

    ``counts`` has source and quota, one row each. A node lists only the sources that it has blocks of.
    """
    item = lambda source, n: F.struct(source.isNull().alias("last"), source.alias("source"), n.cast("long").alias("n"))
    listed = F.array_sort(F.collect_list(item(F.col("source"), F.col("quota"))))
    nodes = counts.where("quota > 0").agg(listed.alias("quota")).select("quota", F.lit(0).alias("shard"), F.lit(shards).alias("width"))
    for level in range((shards - 1).bit_length()):
        if level == TOP_LEVELS:
            nodes = nodes.repartition(1 << TOP_LEVELS, "shard")
        half = F.floor(F.col("width") / 2).cast("int")
        left = split_counts(F.col("quota.n"), half / F.col("width"), F.xxhash64("shard", "width"))
        # The generator keeps the levels apart, so that no draw is repeated inside the next.
        nodes = nodes.select("*", half.alias("half"), F.explode(F.array(left)).alias("left"))
        given = lambda count: F.filter(F.zip_with("quota", "left", lambda q, n: item(q["source"], count(q["n"], n))), lambda q: q["n"] > 0)
        child = lambda quota, shard, width: F.struct(quota.alias("quota"), shard.alias("shard"), width.alias("width"))
        lower = child(given(lambda _, n: n), F.col("shard"), F.col("half"))
        upper = child(given(lambda q, n: q - n), F.col("shard") + F.col("half"), F.col("width") - F.col("half"))
        nodes = nodes.select(F.explode(F.array(lower, upper)).alias("node")).select("node.*").where("width > 0")
    return nodes.select("shard", F.explode("quota").alias("item")).select("shard", "item.source", "item.n")


def running_total(rows: DataFrame, value: str, run: Column, *order: Column | str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same source that come earlier.

    Rows are ordered by ``run``, a number that few of them share, then ``order``. Only one
    row per run is ordered in a source's own task.
    """
    rows = rows.withColumn("_run", run)
    runs = rows.groupBy("source", "_run").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("source").alias("_source"), F.col("_run").alias("_same"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    joined = rows.join(runs, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_run") == F.col("_same")))
    inside = Window.partitionBy("source", "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_earlier") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn("before", total).drop("_source", "_run", "_same", "_earlier")


def fill_up(documents: Column, room: Column) -> Column:
    """Ids of documents that fill ``room`` words well.

    Documents are taken in order, each if it still fits, and a last one is added where
    going over by it comes nearer than stopping short. The best of a few random orders
    counts. ``documents`` is an array of (id, size).
    """
    state = lambda left, taken: F.struct(left.alias("left"), taken.alias("taken"))
    take = lambda s, d: F.when(d["size"] <= s["left"], state(s["left"] - d["size"], F.array_append(s["taken"], d["id"]))).otherwise(s)

    def last(s: Column) -> Column:
        over = F.filter(documents, lambda d: ~F.array_contains(s["taken"], d["id"]) & (d["size"] < 2 * s["left"]))
        nearest = F.array_min(F.transform(over, lambda d: F.struct(d["size"].alias("size"), d["id"].alias("id"))))
        return F.when(F.size(over) > 0, take_over(s, nearest)).otherwise(state(s["left"], s["taken"]))

    take_over = lambda s, d: state(d["size"] - s["left"], F.array_append(s["taken"], d["id"]))
    shuffled = lambda n: F.array_sort(F.transform(documents, lambda d: F.struct(F.xxhash64(d["id"], n).alias("at"), d["id"].alias("id"), d["size"].alias("size"))))
    fill = lambda n: F.aggregate(shuffled(n), state(room.cast("double"), F.array().cast("array<bigint>")), take, last)
    return F.array_min(F.transform(F.sequence(F.lit(1), F.lit(ORDERS)), fill))["taken"]


class MixPlan(NamedTuple):
    """What the mix takes of each piece, a row for every source and piece, and the numbers of pieces and shards."""

    taken: DataFrame
    pieces: int
    shards: int


def plan_mix(sized: DataFrame, weights: DataFrame, most: float = 3.0, shard_words: int = SHARD_WORDS) -> MixPlan:
    """Decide how often each document is taken and which shards get it; ``with_shards`` applies the plan.

    ``sized`` has doc_id, source and size (words); ``weights`` has source and weight, a
    positive number, with a row for each source to take from (null is a source too).
    Sources take whole documents and meet their targets to within about one short
    document; none is taken more than ``most`` times, rounded up. The same input always
    gives the same mix.
    """
    documents, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards, pieces = max(1, round(words / shard_words)), max(1, documents // PIECE_DOCUMENTS)
    dealt = _dealt(sized, pieces)

    short_words = F.sum(F.when(F.col("size") <= FILL_WORDS, F.col("size")).otherwise(0))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), short_words.alias("short_size"))
    matched = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = capped_targets(matched, most).withColumn("passes", F.floor(ratio + 1e-12))
    sources = sources.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
    block_words = max(1.0, words / (shards * SHARD_BLOCKS))
    sources = stored(sources.withColumn("blocks", F.ceil(F.greatest(F.lit(1.0), F.col("source_size") / block_words))), "sources")

    # Where each piece lies on its source's line of words: those of long documents come after the others.
    held = dealt.groupBy("source", "piece").agg(F.sum("size").alias("words"))
    held = _with_source(held, sources.select("source", *_EACH))
    placed = running_total(held, "words", F.floor(F.col("piece") / RUN_ROWS), "piece").withColumnRenamed("before", "start")
    placed = placed.withColumn("block", F.least(F.floor(F.col("start") * F.col("blocks") / F.greatest("source_size", F.lit(1))), F.col("blocks") - 1))
    placed = placed.withColumn("long", F.col("piece") >= pieces).withColumn("at", F.col("start") - F.when(F.col("long"), F.col("short_size")).otherwise(0))

    # The rest of the last pass takes its share of the long documents, or more if the others don't suffice, then whole pieces of those.
    fair = F.col("rest") * (1 - F.col("short_size") / F.greatest("source_size", F.lit(1)))
    chance = F.pmod(F.xxhash64("source", "piece", "words"), F.lit(1 << 40)) / float(1 << 40)
    due = (F.col("at") + chance * F.col("words") < fair) | (F.col("at") < F.col("rest") - F.col("short_size"))
    long_taken = F.col("long") & due & (F.col("at") + F.col("words") <= F.col("rest"))
    placed = placed.withColumn("long_taken", long_taken)
    placed = _with_source(placed, placed.groupBy("source").agg(F.sum(F.when(F.col("long_taken"), F.col("words")).otherwise(0)).alias("long_reached")))
    whole = F.when(F.col("long"), F.col("long_taken")).otherwise(F.col("at") + F.col("words") <= F.col("rest") - F.col("long_reached"))
    placed = stored(placed.withColumn("whole", whole & (F.col("rest") > 0)), "pieces")

    # What is still missing comes from documents of the next pieces, as many as fit.
    reached = F.sum(F.when(F.col("whole") & ~F.col("long"), F.col("words")).otherwise(0))
    short = placed.groupBy("source").agg((reached + F.first("long_reached")).alias("reached"), F.first("rest").alias("rest")).where("rest > reached")
    near = _with_source(placed.where("not whole").select("source", "piece", "at", "long", "long_reached"), short)
    near = near.where(F.col("at") < F.when(F.col("long"), F.col("long_reached")).otherwise(F.col("reached") - F.col("long_reached")) + FILL_WORDS)
    near = near.select(F.col("source").alias("_source"), F.col("piece").alias("_piece"), (F.col("rest") - F.col("reached")).alias("room"))
    offered = dealt.where("size > 0").join(near, F.col("source").eqNullSafe(F.col("_source")) & (F.col("piece") == F.col("_piece")))
    offered = offered.groupBy("source", "name", "room").agg(F.sum("size").alias("size"))
    one = F.struct(F.col("name").alias("id"), "size")
    filled = offered.groupBy("source").agg(F.array_sort(F.collect_list(one)).alias("documents"), F.first("room").alias("room"))
    filled = filled.select("source", fill_up(F.col("documents"), F.col("room")).alias("added"))

    # Each pass over a block is one draw; the tree says how many draws of a source each shard gets.
    part = F.max(F.col("whole").cast("int"))
    draws = stored(placed.groupBy("source", "block").agg((F.first("passes") + part).alias("draws")).where("draws > 0"), "draws")
    quotas = stored(shard_quotas(draws.groupBy("source").agg(F.sum("draws").alias("quota")), shards), "quotas")
    places = running_total(quotas, "n", F.floor(F.col("shard") / RUN_ROWS), "shard")
    places = places.select("source", "shard", F.explode(F.expr("sequence(before, before + n - 1)")).alias("place"))
    passes = draws.select("source", "block", F.explode(F.expr("sequence(1L, draws)")).alias("pass"), F.lit(1).alias("one"))
    permuted = F.xxhash64("block", "pass")
    passes = running_total(passes, "one", F.pmod(permuted, F.lit(1 + shards * SHARD_BLOCKS // RUN_ROWS)), permuted, "block", "pass")
    places = places.withColumnRenamed("source", "_source")
    drawn = passes.join(places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("before") == F.col("place")))
    to_shards = drawn.groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("draws"))

    blocks = to_shards.select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.transform("draws", lambda d: d["shard"]).alias("shards"))
    planned = placed.join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left").drop("_source", "_block")
    extra = filled.select("source", F.explode("added").alias("name"))
    either = F.array(F.pmod("name", F.lit(pieces)), F.pmod("name", F.lit(pieces)) + pieces)  # the name doesn't tell a long document
    extra = extra.select("source", "name", F.explode(either).alias("piece")).groupBy("source", "piece")
    extra = extra.agg(F.collect_set("name").alias("added")).select(F.col("source").alias("_source"), F.col("piece").alias("_piece"), "added")
    planned = planned.join(extra, F.col("source").eqNullSafe(F.col("_source")) & (F.col("piece") == F.col("_piece")), "left")
    planned = planned.select("source", "piece", "source_size", "target", "passes", "whole", "added", "shards")
    return MixPlan(stored(planned, "mix"), pieces, shards)


def with_shards(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """Every row of ``sized`` with its source's source_size and target and the shards that get a copy of it.

    ``shards`` is an array<int>, empty for a row that the mix leaves out. Columns of those
    three names are replaced, others stay. Empty documents follow their block. Rows that
    repeat an id and size are taken alike; those of a source without a weight aren't taken.
    """
    results = ("source_size", "target", "shards")
    rows = _dealt(sized.select(*(F.col(c).alias(f"in_{c}") for c in sized.columns if c not in results), "doc_id", "source", "size"), plan.pieces)
    # The plan grows with the documents but is small on disk, where repeated values are packed: no broadcast.
    taken = plan.taken.withColumnsRenamed({"source": "_source", "piece": "_piece"}).hint("merge")
    joined = rows.join(taken, F.col("source").eqNullSafe(F.col("_source")) & (F.col("piece") == F.col("_piece")), "left")
    more = F.col("whole") | F.coalesce(F.array_contains("added", F.col("name")), F.lit(False))
    copies = F.coalesce(F.col("passes") + more.cast("int"), F.lit(0)).cast("int")
    # A document that fills the rest from beyond the last drawn block goes to a shard by its hash.
    spare = F.array_repeat(F.pmod("name", F.lit(plan.shards)).cast("int"), copies)
    to = F.slice(F.concat(F.coalesce("shards", F.array().cast("array<int>")), spare), F.lit(1), copies)
    kept = [F.col(f"in_{c}").alias(c) for c in sized.columns if c not in results]
    return joined.select(*kept, F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"), to.alias("shards"))


def draw_mix(mixed: DataFrame) -> DataFrame:
    """One row for every copy, with its ``shard`` in place of ``shards``: shards lie together and each is shuffled.

    An earlier column ``shard`` is replaced.
    """
    rows = mixed.drop("shard").select("*", F.posexplode("shards").alias("_copy", "shard")).drop("shards")
    return rows.repartition("shard").sortWithinPartitions("shard", F.xxhash64("doc_id", "_copy")).drop("_copy")


def _dealt(sized: DataFrame, pieces: int) -> DataFrame:
    """Add each document's hash, its ``name``, and the piece that it belongs to; those of long documents are numbered from ``pieces`` on."""
    apart = F.when(F.col("size") > FILL_WORDS, pieces).otherwise(0)
    return sized.withColumn("name", F.xxhash64("doc_id", "size")).withColumn("piece", F.pmod("name", F.lit(pieces)) + apart)


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on source, where null equals null."""
    right = sources.withColumnRenamed("source", "_source")
    return rows.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights dealt in turn to the distinct sources by code point, null last; one short row per source is ordered."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.select("source").distinct().withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each; sources weigh 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mix = with_shards(sized, plan_mix(sized, repeating_weights(sized)))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")
