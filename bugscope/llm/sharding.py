"""Shards of near equal bytes that keep equal texts together, in SQL functions only.

Texts are laid on a line in the order of their hashes; copies of a text are one atomic
group. Shards are stretches of that line. A binary search finds the smallest capacity for
which the line can be cut into the wanted number of shards, each try filling one shard
after the other. The search runs over a few thousand atoms, which hold all groups of a
range of hashes; an atom in which a cut falls is split until every cut lies between groups,
so the capacity is exact for any number of texts.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.llm.components import stored

#: Order keys have 63 bits; the first atoms share so many leading bits, and a split uses so many more.
KEY_BITS, FIRST_BITS, SPLIT_BITS = 63, 13, 10
#: Rows of a shard that are numbered together.
TILE_ROWS = 50_000


def order_key(text: Column) -> Column:
    """Place of a text on the line: a hash from 0 on, equal for equal texts; null counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 1)


def _at_most(x: str) -> str:
    """How many atoms end at ``x`` or before, by bisection of ``ends``."""
    middle = "shiftright(w.low + w.high + 1, 1)"
    half = f"if(get(ends, {middle} - 1) <= {x}, struct({middle} as low, w.high as high), struct(w.low as low, {middle} - 1 as high))"
    return f"aggregate(sequence(1, 32), struct(0 as low, size(ends) as high), (w, _) -> if(w.low = w.high, w, {half}), w -> w.low)"


def _edge(count: str) -> str:
    """Where the first ``count`` atoms end."""
    return f"coalesce(get(ends, {count} - 1), 0L)"


def _filled(start: str, capacity: str) -> str:
    """Where a shard that begins at ``start`` is full; inside an atom of several groups that may be anywhere."""
    return f"get(transform(array({_at_most(f'{start} + {capacity}')}), n -> if(coalesce(get(several, n), false), {start} + {capacity}, {_edge('n')})), 0)"


def _smallest_capacity(shards: int) -> str:
    """Least capacity at which ``shards`` shards, filled one after the other, reach the end of the line."""
    fits = f"aggregate(sequence(1, {shards}), 0L, (start, _) -> {_filled('start', 'shiftright(c.low + c.high, 1)')}) >= total"
    half = f"if({fits}, struct(c.low as low, shiftright(c.low + c.high, 1) as high), struct(shiftright(c.low + c.high, 1) as low, c.high as high))"
    return f"aggregate(sequence(1, {KEY_BITS}), struct(0L as low, total as high), (c, _) -> if(c.high - c.low <= 1, c, {half}), c -> c.high)"


def _full_ends(shards: int, capacity: int) -> str:
    """Ends of ``shards`` shards of ``capacity`` that are filled one after the other."""
    return f"slice(aggregate(sequence(1, {shards}), array(0L), (s, _) -> array_append(s, {_filled('element_at(s, -1)', f'{capacity}L')})), 2, {shards})"


def _earliest_ends(shards: int, capacity: int) -> str:
    """For each shard the earliest place where it may end so that the later ones can take the rest."""
    before = f"element_at(s, 1) - {capacity}L"
    end = f"if({before} <= 0, 0L, get(ends, {_at_most(f'{before} - 1')}))"
    return f"slice(aggregate(sequence(1, {shards}), array(total), (s, _) -> array_prepend(s, {end})), 2, {shards})"


def _even_ends(earliest: list[int], capacity: int) -> str:
    """Ends of all shards, as even as the atoms allow within the capacity.

    Filling every shard would leave the last ones short, or empty where one large group
    sets the capacity. So a shard ends next to its share of what is left.
    """
    shards, places = len(earliest), f"array({', '.join(f'{x}L' for x in earliest)})"
    start = "element_at(s, -1)"
    share = f"({start} + (total - {start}) div ({shards} + 1 - k))"
    low, high = _edge("n"), "coalesce(get(ends, n), total)"
    near = f"get(transform(array({_at_most(share)}), n -> if({low} > {start} and {share} - {low} <= {high} - {share}, {low}, {high})), 0)"
    latest = _edge(_at_most(f"{start} + {capacity}L"))
    end = f"greatest(get({places}, k - 1), least({near}, {latest}))"
    return f"slice(aggregate(sequence(1, {shards}), array(0L), (s, k) -> array_append(s, {end})), 2, {shards})"


class ShardPlan(NamedTuple):
    """Bytes that the largest shard needs at least, and the last order key of each shard but the last."""

    capacity: int
    cuts: list[int]


def plan_shards(sized: DataFrame, shards: int) -> ShardPlan:
    """Where to cut the line of ``sized`` (``at``: order key, ``size``: 1 or more) into shards.

    Only sums over ranges of keys leave the tasks: a few thousand rows for each cut, however
    many texts there are. Without rows all shards are empty.
    """

    def atoms_of(rows: DataFrame, bits: int) -> DataFrame:
        range_of_keys = rows.groupBy(F.shiftright("at", KEY_BITS - bits).alias("leading"))
        sums = range_of_keys.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("size").alias("size"))
        return sums.select("first", "last", "size", F.lit(min(KEY_BITS, bits + SPLIT_BITS)).alias("next_bits"))

    atoms = stored(atoms_of(sized, FIRST_BITS), "atoms")
    while True:
        end = F.sum("size").over(Window.orderBy("first"))
        listed = atoms.select(F.struct(end.alias("end"), "first", "last", "next_bits").alias("atom")).agg(F.array_sort(F.collect_list("atom")).alias("atoms"))
        last = F.get("atoms", F.size("atoms") - 1)
        line = listed.select(
            "atoms",
            F.transform("atoms", lambda a: a["end"]).alias("ends"),
            F.transform("atoms", lambda a: a["first"] < a["last"]).alias("several"),
            F.coalesce(last["end"], F.lit(0)).alias("total"),
        )
        line = stored(line, "line")
        capacity = line.selectExpr(_smallest_capacity(shards)).first()[0]
        inside = f"filter({_full_ends(shards, capacity)}, x -> {_edge(_at_most('x'))} < x)"
        split = line.selectExpr(f"array_distinct(transform({inside}, x -> get(atoms, {_at_most('x')})))").first()[0]
        if not split:
            break
        within = lambda column, group: reduce(lambda a, b: a | b, (F.col(column).between(a["first"], a["last"]) for a in group))
        by_bits = [(bits, [a for a in split if a["next_bits"] == bits]) for bits in {a["next_bits"] for a in split}]
        finer = [atoms_of(sized.where(within("at", group)), bits) for bits, group in by_bits]
        atoms = stored(reduce(DataFrame.union, finer, atoms.where(~within("first", split))), "atoms")
    earliest = line.selectExpr(_earliest_ends(shards, capacity)).first()[0]
    last_keys = f"transform({_even_ends(earliest, capacity)}, x -> coalesce(get(atoms, {_at_most('x')} - 1).last, -1L))"
    return ShardPlan(capacity, line.selectExpr(f"slice({last_keys}, 1, {shards - 1})").first()[0])


def shard_of(at: Column, cuts: list[int], first: int = 0) -> Column:
    """Number of the shard that holds order key ``at``, by a tree of comparisons with the ``cuts``."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    left, right = shard_of(at, cuts[:middle], first), shard_of(at, cuts[middle + 1 :], first + middle + 1)
    return F.when(at <= cuts[middle], left).otherwise(right)


def shard_texts(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and place of every row of ``docs``, which has doc_id and text.

    Returns doc_id, size (UTF-8 bytes and one more; null texts have none), text_crc32, shard
    (from 0) and slot (from 0, without gaps in a shard, in an order drawn by hash). Equal
    texts share a shard, null ones that of the empty text. No shard could be cut to hold
    less than the largest one does, the others are about equal. Rows that repeat an id get
    slots of their own; other columns are left out: join them back by id, or apply
    ``shard_of`` to the whole rows. No rows give an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), order_key(text).alias("at"))
    sized = stored(sized, "sizes")
    placed = sized.withColumn("shard", shard_of(F.col("at"), plan_shards(sized, shards).cuts))

    # Rows are numbered tile by tile, so no shard is sorted in one task.
    mark = F.xxhash64("doc_id", "at")
    tiles = sized.count() // (shards * TILE_ROWS) + 1
    tiled = placed.withColumn("tile", F.pmod(mark, F.lit(tiles)))
    counts = tiled.groupBy("shard", "tile").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("tile")) - F.col("n")
    numbered = tiled.withColumn("place", F.row_number().over(Window.partitionBy("shard", "tile").orderBy(mark, "doc_id", "at")))
    offsets = counts.select("shard", "tile", before.alias("before"))
    slot = (F.col("before") + F.col("place") - 1).alias("slot")
    return numbered.join(offsets, ["shard", "tile"]).select("doc_id", "size", "text_crc32", "shard", slot)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in eight shards of near equal bytes, copies together."""
    placed = shard_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
