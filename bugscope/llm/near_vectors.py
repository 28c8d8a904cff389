"""Near duplicates among embeddings by spherical-cap filters.

A filter is the cap around a direction. Directions are product codes: one short
code word for each part of the vector, so that all caps that hold a vector can be
listed by extending code words part by part and dropping those that can't reach
the edge any more. Vectors that share a cap are compared exactly.

Caps get smaller as the table grows, and a linked pair shares one less often. So there
are several independent sets of caps, each in its own random rotation, as many as it
takes for a pair to be missed equally rarely at every size, whatever the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from bugscope.llm.batches import groups
from bugscope.llm.components import components, stored
from bugscope.llm.search import is_finite_vector

#: Parts of a code word, caps of a set that hold a vector on average, and unrelated vectors that share a cap.
PARTS, CAPS_PER_VECTOR, CAP_ROWS = 2, 10, 64
#: Chance that a pair just similar enough to be linked shares no cap, and pairs that measure it for one set.
MISSED, SAMPLE_PAIRS = 1e-4, 1000
#: Vectors of one cap that are compared in one step; larger caps are cut into tiles.
TILE_ROWS = 1000


def share_beyond(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Cosines from 1 to -1, and the share of all directions that are at least so close to a given one."""
    angles = np.linspace(0, np.pi, 200_001)
    shares = np.cumsum(np.sin(angles) ** (width - 2))
    return np.cos(angles), shares / shares[-1]


class CapFilters:
    """Sets of caps for about ``rows`` vectors of ``width`` components, to find pairs of cosine ``least`` or more."""

    def __init__(self, rows: int, width: int, least: float, seed: int = 7):
        self.size = -(-max(width, PARTS) // PARTS)
        cosines, shares = share_beyond(PARTS * self.size)
        # A cap narrower than the angle of a link would hardly ever hold both ends.
        share = max(min(0.5, CAP_ROWS / max(rows, 1)), float(np.interp(-least, -cosines, shares)))
        self.edge = float(np.interp(share, shares, cosines))
        self.words = max(4, round((CAPS_PER_VECTOR / share) ** (1 / PARTS)))
        random = np.random.default_rng(seed)
        self.sets = [self._draw(random)]
        missed = max(self._missed(random, least), 1 / SAMPLE_PAIRS)
        if missed < 1:
            self.sets += [self._draw(random) for _ in range(int(np.ceil(np.log(MISSED) / np.log(missed))) - 1)]

    def _draw(self, random: np.random.Generator) -> np.ndarray:
        """Code words of each part, as the components of vectors before a random rotation: PARTS x width x words."""
        codes = random.standard_normal((PARTS, self.words, self.size))
        codes /= np.linalg.norm(codes, axis=2, keepdims=True) * PARTS**0.5
        turn = np.linalg.qr(random.standard_normal((PARTS * self.size, PARTS * self.size)))[0]
        return np.stack([turn[:, i * self.size : (i + 1) * self.size] @ codes[i].T for i in range(PARTS)])

    def _missed(self, random: np.random.Generator, least: float) -> float:
        """Share of random pairs of cosine ``least`` that have no cap of the first set in common."""
        one, other = random.standard_normal((2, SAMPLE_PAIRS, PARTS * self.size))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (one * other).sum(axis=1, keepdims=True) * one
        other *= max(0.0, 1 - least**2) ** 0.5 / np.linalg.norm(other, axis=1, keepdims=True)
        return 1 - self.sharing(one, least * one + other).mean()

    def sharing(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether each row of ``ones`` has a cap in common with the same row of ``others``."""
        caps = len(self.sets) * self.words**PARTS
        keys = [row * caps + cap for row, cap in (self.holding(ones), self.holding(others))]
        return np.isin(np.arange(len(ones)), np.intersect1d(*keys) // caps)

    def holding(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and cap numbers of all caps that hold each row, in order of the rows."""
        found = [self._holding(units, codes) for codes in self.sets]
        rows = np.concatenate([row for row, _ in found])
        caps = np.concatenate([cap + i * self.words**PARTS for i, (_, cap) in enumerate(found)])
        order = np.argsort(rows, kind="stable")
        return rows[order], caps[order]

    def _holding(self, units: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = [units @ part[: units.shape[1]] for part in codes]
        reach = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]  # best that the parts from i on add
        row, cap, sofar = np.arange(len(units)), np.zeros(len(units), dtype=np.int64), np.zeros(len(units))
        for i in range(PARTS):
            total = sofar[:, None] + scores[i][row]
            rest = reach[i + 1][row] if i + 1 < PARTS else 0.0
            at, word = np.nonzero(total + np.reshape(rest, (-1, 1)) >= self.edge)
            row, cap, sofar = row[at], cap[at] * self.words + word, total[at, word]
        return row, cap


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one in double precision; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def local_components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches through a matrix of links."""
    low = ids
    while True:
        new = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1))
        if (new == low).all():
            return low
        low = new


def near_vector_groups(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and group of every vector; linked are vectors whose cosine is at least ``least``.

    ``vectors`` has vec_id long and embedding array<float or double>. Returns
    vec_id, n_links (other rows linked directly), component_id (smallest id
    reachable by links, itself included) and kept (the id is its component's).
    Null, empty and zero vectors and those with null or non-finite components link
    with nothing; shorter vectors count as ending in zeros. Equal vectors are
    searched once and counted in full. A pair is counted in the first cap that its
    two vectors share, so no list of pairs is needed to count it once.
    """
    spark = vectors.sparkSession
    usable = is_finite_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    valid = vectors.where(usable).select("vec_id", "embedding")
    distinct = valid.groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    rows, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    filters = CapFilters(rows, width, least)

    def find_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                row, cap = filters.holding(unit_rows(part.column("embedding"), width))
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                caps = pa.ListArray.from_arrays(pa.array(offsets), pa.array(cap))
                yield pa.RecordBatch.from_arrays([*part.columns, caps], names=["class_id", "copies", "embedding", "caps"])

    slim = distinct.select("class_id", "copies", "embedding")
    coded = stored(slim.mapInArrow(find_caps, slim.select("*").schema.add("caps", ArrayType(LongType()))), "caps")
    held = coded.withColumn("cap", F.explode("caps"))
    tiles = F.ceil(F.count("*") / TILE_ROWS).alias("tiles")
    large = coded.select(F.explode("caps").alias("cap")).groupBy("cap").agg(tiles).where("tiles > 1")
    tiled = held.join(large, "cap", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("class_id"), "tiles"))
    tiled = tiled.withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
    cell = F.struct("cap", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
    cells = tiled.select(F.xxhash64(cell).alias("cell"), "cap", "tile", (F.col("tile") == F.col("other")).alias("same"), "class_id", "copies", "embedding")
    dealt = cells.repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, "cell"):
            if cell.num_rows > 1:
                yield from link_cell(cell, filters, width, least)

    found = stored(dealt.mapInArrow(compare, "class_id long, links long, low long"), "links")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups_of = components(found.select(F.col("class_id").alias("a"), F.col("low").alias("b")))
    classes = coded.select("class_id", "copies", "embedding").join(links, "class_id", "left")
    classes = classes.join(groups_of.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"),
    )
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = valid.join(classes, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def link_cell(cell: pa.Table, filters: CapFilters, width: int, least: float) -> Iterator[pa.RecordBatch]:
    """Links of the rows of one cell: per row how many copies it links, counted in the first shared cap only."""
    ids = cell["class_id"].to_numpy()
    units = unit_rows(cell["embedding"].combine_chunks(), width)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if not cell["same"][0].as_py():
        tile = cell["tile"].to_numpy()
        linked &= tile[:, None] != tile
    some = np.flatnonzero(linked.any(axis=1))
    if not some.size:
        return
    linked, ids = linked[np.ix_(some, some)], ids[some]
    row, cap = filters.holding(units[some])
    earlier = cap < cell["cap"][0].as_py()
    names, column = np.unique(cap[earlier], return_inverse=True)
    inside = np.zeros((len(some), len(names)), dtype=np.float32)
    inside[row[earlier], column] = 1
    counted = linked & (inside @ inside.T == 0)
    links = counted @ cell["copies"].to_numpy()[some]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(local_components(linked, ids))], names=["class_id", "links", "low"])


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` whatever their labels."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
