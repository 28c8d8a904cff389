"""Near-duplicate texts by min-max hashing of word shingles.

Each permutation of the shingles gives a text two signature values, its minimum
and its maximum. Texts that agree in a band of values meet in a bucket, and links
are confirmed on the full sets in two passes: first every text against its
bucket's smallest id, which joins most groups at once, then the pairs of each
bucket that are still in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.batches import groups, slices
from bugscope.llm.components import components, stored
from bugscope.llm.near_vectors import local_components
from bugscope.llm.words import hashed_words, mixed

#: Permutations, each of which gives a minimum and a maximum, and values of one band.
PERMUTATIONS, BAND_VALUES = 60, 5
#: Texts of one bucket that are compared in one step; larger buckets are cut into tiles.
TILE_ROWS = 1000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in one array, and where each text's begin (one more place at the end).

    A text of fewer than ``width`` words has its whole sequence as one shingle; one without words has none.
    """
    words = hashed_words(texts)
    n = words.counts
    sizes = np.where(n == 0, 0, np.maximum(n - width + 1, 1))
    text = np.repeat(np.arange(len(n)), sizes)
    starts = np.cumsum(sizes) - sizes
    at = words.first[text] + np.arange(len(text)) - starts[text]
    stop = (words.first + n)[text]
    hashes = np.zeros(len(text), dtype=np.uint64)
    for i in range(width):
        place = at + i
        inside = place < stop
        word = words.hashes[np.minimum(place, len(words.hashes) - 1)] if len(words.hashes) else hashes
        hashes = np.where(inside, mixed(hashes * np.uint64(3) + word), hashes)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def min_max_bands(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of band hashes for each non-empty set.

    Every permutation is evaluated once and gives two values that agree between two
    sets with a probability equal to their similarity: its minimum and its maximum.
    """
    starts = edges[:-1][np.diff(edges) > 0]
    if not len(starts):
        return np.empty((0, 2 * PERMUTATIONS // BAND_VALUES), dtype=np.int64)
    random = np.random.default_rng(11)
    factors = random.integers(0, 1 << 63, (PERMUTATIONS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values = []
    for factor, shift in factors:
        permuted = (hashes ^ shift) * factor
        values += [np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)]
    bands = []
    # Values i, i + bands, i + 2 bands ...: the two of one permutation go to different bands.
    for band in range(len(values) // BAND_VALUES):
        key = np.full(len(starts), band, dtype=np.uint64)
        for value in values[band :: len(values) // BAND_VALUES]:
            key = mixed(key * np.uint64(3) + value)
        bands.append(key)
    return np.stack(bands, axis=1).view(np.int64)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Size of every document's shingle set and its group of near duplicates.

    ``docs`` has doc_id long and text. A set holds the distinct runs of ``width``
    words, or the whole sequence of a shorter text. Two documents are linked if their
    sets share at least ``percent`` of their union. Returns doc_id, n_shingles,
    component_id (smallest id reachable by links, itself included) and kept (the id
    is its component's). Texts that are null or without words have an empty set and
    link with nothing. Equal sets are searched once, so that copies never meet as
    pairs. Rows that repeat an id share its group; rows without an id are kept alone.
    """
    rows = docs.select("doc_id", "text")
    sketched = stored(rows.mapInArrow(lambda batches: sketches(batches, width), _SKETCH), "sketches")
    usable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    classes = sketched.where(usable).groupBy("low", "high").agg(F.min("doc_id").alias("class_id"))
    members = stored(
        sketched.where(usable).join(classes, ["low", "high"]).select(
            "doc_id", "n_shingles", "class_id", F.when(F.col("doc_id") == F.col("class_id"), F.col("bands")).alias("bands")
        ),
        "members",
    )
    banded = members.select(F.explode("bands").alias("bucket"), "class_id").distinct()
    shared = banded.groupBy("bucket").agg(F.min("class_id").alias("leader"), F.max("class_id").alias("last")).where("leader < last")
    met = stored(banded.join(shared.drop("last"), "bucket"), "buckets")
    sought = met.select(F.col("class_id").alias("doc_id")).distinct().hint("shuffle_hash")
    sets = rows.join(sought, "doc_id", "left_semi").mapInArrow(lambda batches: full_sets(batches, width), "class_id long, shingles binary")
    sets = stored(sets, "sets")

    pairs = met.where("class_id > leader").select("class_id", "leader").distinct()
    of_leader = sets.select(F.col("class_id").alias("leader"), F.col("shingles").alias("others"))
    pairs = pairs.join(sets, "class_id").join(of_leader, "leader").select("class_id", "leader", "shingles", "others")
    links = stored(pairs.mapInArrow(lambda batches: linked_pairs(batches, percent), "a long, b long"), "links")
    joined = stored(components(links).select(F.col("id").alias("a"), F.col("component").alias("b")), "groups")

    grouped = met.join(joined.withColumnRenamed("a", "class_id"), "class_id", "left")
    grouped = grouped.select("bucket", "class_id", F.coalesce("b", "class_id").alias("part"))
    tiles = F.ceil(F.count("*") / TILE_ROWS).alias("tiles")
    split = grouped.groupBy("bucket").agg(F.min("part").alias("first"), F.max("part").alias("last"), tiles).where("first < last")
    tiled = grouped.join(split.select("bucket", "tiles"), "bucket").withColumn("tile", F.pmod(F.xxhash64("class_id"), "tiles"))
    tiled = tiled.withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
    cell = F.xxhash64("bucket", F.least("tile", "other"), F.greatest("tile", "other"))
    cells = tiled.select(cell.alias("cell"), "class_id", "part").join(sets, "class_id")
    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    more = dealt.mapInArrow(lambda batches: linked_in_cells(batches, percent), "a long, b long")
    found = components(joined.union(more))

    in_group = members.join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
    in_group = in_group.select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    alone = sketched.where(~usable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return in_group.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


_SKETCH = "doc_id long, n_shingles long, low long, high long, bands array<long>"


def sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text: number of shingles, a 128-bit fingerprint of the set, and its bands (null for an empty set)."""
    for batch in batches:
        for part in slices(batch):
            hashes, edges = shingle_sets(part.column("text"), width)
            sizes = np.diff(edges)
            some = sizes > 0
            prints = np.zeros((2, len(sizes)), dtype=np.uint64)
            if some.any():
                for i, seed in enumerate((0x243F6A8885A308D3, 0x13198A2E03707344)):
                    prints[i, some] = np.add.reduceat(mixed(hashes ^ np.uint64(seed)), edges[:-1][some])
            bands = min_max_bands(hashes, edges)
            offsets = np.append(0, np.cumsum(some)).astype(np.int32) * bands.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands.ravel()))
            low, high = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(low), pa.array(high), lists],
                names=["doc_id", "n_shingles", "low", "high", "bands"],
            )


def full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Ids with the sorted shingle hashes of their texts, eight bytes each."""
    for batch in batches:
        for part in slices(batch):
            hashes, edges = shingle_sets(part.column("text"), width)
            raw = [hashes[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(raw, pa.binary())], names=["class_id", "shingles"])


def linked_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of a batch whose full sets are similar enough."""
    for batch in batches:
        linked = []
        for one, other in zip(batch.column("shingles"), batch.column("others")):
            one, other = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, other))
            least, most = sorted((len(one), len(other)))
            both = len(np.intersect1d(one, other, assume_unique=True)) if 100 * least >= percent * most else 0
            linked.append(100 * both >= percent * (least + most - both))
        yield pa.RecordBatch.from_arrays([batch.column("class_id"), batch.column("leader")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))


def linked_in_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each linked text of a cell with the smallest id that it reaches there; texts of one group aren't compared."""
    for cell in groups(batches, "cell"):
        ids, part = cell["class_id"].to_numpy(), cell["part"].to_numpy()
        if (part == part[0]).all():
            continue
        raw = cell["shingles"].combine_chunks()
        sizes = raw.cast(pa.large_binary()).to_pylist()
        hashes = np.frombuffer(b"".join(sizes), dtype=np.uint64)
        sizes = np.array([len(x) // 8 for x in sizes])
        row = np.repeat(np.arange(len(ids)), sizes)
        _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
        kept = times[column] > 1
        row, column = row[kept], (np.cumsum(times > 1) - 1)[column[kept]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(ids), len(ids)), dtype=np.float32)  # whole numbers below 2^24 are exact
        for start in range(0, int((times > 1).sum()), 4096):
            a, b = np.searchsorted(column, (start, start + 4096))
            inside = np.zeros((len(ids), 4096), dtype=np.float32)
            inside[row[a:b], column[a:b] - start] = 1
            both += inside @ inside.T
        linked = 100.0 * both >= percent * (sizes[:, None] + sizes - both.astype(np.float64))
        linked &= part[:, None] != part
        low = local_components(linked, ids)
        changed = low != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[changed]), pa.array(low[changed])], names=["a", "b"])


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by pairs of neighbouring words."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
