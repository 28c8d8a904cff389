"""Hard negatives for anchors: differently labelled rows that score nearly as high as a positive.

Each task joins a block of anchors with a shard of the rows by threshold. The shard is an
inverted index over parts of the vectors. Scores are accumulated part by part; a row's
remaining components are left out once its score so far and the norms that remain can't
reach the threshold. The threshold begins high and is lowered only while a window of
scores lacks rows; the search then goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.llm.components import stored
from bugscope.llm.search import is_finite_vector

#: Rows of a shard and anchors of a block; components of an index part.
SHARD_ROWS, BLOCK_ANCHORS, PART = 10_000, 10_000, 16
#: Thresholds of the successive searches, from the lowest score of any window (0) to the highest that can be reached (1).
LEVELS = (0.75, 0.625, 0.5, 0.0)


class NormIndex:
    """A shard's vectors by parts of their components, with the norms that remain from each part on."""

    def __init__(self, vectors: np.ndarray):
        self.terms = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0), kind="stable")  # most weight first
        self.starts = list(range(0, vectors.shape[1], PART))
        self.postings = [np.ascontiguousarray(vectors[:, self.terms[start : start + PART]]) for start in self.starts]
        self.tails = self._tails(vectors[:, self.terms])
        self.longest = float(self.tails[0].max(initial=0.0))

    def _tails(self, vectors: np.ndarray) -> np.ndarray:
        """Norms from each part on, a little rounded up, and 0 after the last: parts x vectors."""
        squares = np.add.reduceat(vectors.astype(float) ** 2, self.starts, axis=1)
        sums = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
        return np.ascontiguousarray(np.pad(np.sqrt(sums) * (1 + 1e-9), ((0, 0), (0, 1))).T)

    def search(self, query: np.ndarray) -> Callable[[float], tuple[np.ndarray, np.ndarray]]:
        """A function that gives row numbers and inner products of all rows that reach a threshold.

        It may be asked for lower and lower thresholds and goes on from the scores that it
        has accumulated: a part of a row is read at most once, and only if the row's score so
        far and the norms that remain can reach the threshold.
        """
        query = query[self.terms]
        rest = self._tails(query[None])[:, 0]
        score = np.zeros(len(self.postings[0]), dtype=query.dtype)
        bound = self.tails[0] * rest[0]
        done = np.zeros(len(score), dtype=np.int16)

        def at_least(least: float) -> tuple[np.ndarray, np.ndarray]:
            for part, values in enumerate(self.postings):
                at = np.flatnonzero((done == part) & (bound >= least))
                if at.size:
                    start = self.starts[part]
                    score[at] += (values if at.size == len(values) else values[at]) @ query[start : start + PART]
                    bound[at] = score[at] + self.tails[part + 1][at] * rest[part + 1]
                    done[at] = part + 1
            found = np.flatnonzero(bound >= least)
            return found, score[found]

        return at_least


def fill_windows(index: NormIndex, ids: np.ndarray, allowed: np.ndarray, query: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (lowest and highest score) the ids and scores of its k best allowed rows, ties to the smaller id."""
    reach = float(np.linalg.norm(query.astype(float))) * index.longest * (1 + 1e-9) + 1
    lowest = max(-reach, min(low for low, _ in windows))
    highest = min(reach, max(high for _, high in windows))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    at_least = index.search(query)
    for level in LEVELS:
        least = lowest + level * (highest - lowest)
        rows, scores = at_least(least - 1e-9 * abs(least))  # a window's edge may be rounded
        rows, scores = rows[allowed[rows]], scores[allowed[rows]]
        order = np.lexsort((ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        inside = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
        found = [(ids[rows[at]], scores[at]) for at in inside]
        if all(len(at) == k for at in inside):
            break
    return found


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of whole numbers as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    out = np.zeros((len(lists), width), dtype=np.int64)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _threshold_join(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Best rows of each window of each anchor within every shard, as anchor_id, high, id and score.

    ``anchors`` has id, label, terms and windows, an array of (low, high); null is no limit.
    """
    (n_rows, row_width), (n_anchors, anchor_width) = (df.agg(F.count("*"), F.max(F.size("terms"))).first() for df in (rows, anchors))
    width = max(1, row_width or 0, anchor_width or 0)
    shards, blocks = n_rows // SHARD_ROWS + 1, n_anchors // BLOCK_ANCHORS + 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.withColumn("block", place(blocks)).select("*", every(shards).alias("shard"))
    held = rows.withColumn("shard", place(shards)).select("*", every(blocks).alias("block"))

    def join(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(asked) and len(held):
            queries, vectors = _vectors(asked["terms"], width), _vectors(held["terms"], width)
            size = lambda x: int(np.abs(x.astype(float)).max(initial=0))
            if size(queries) * size(vectors) * width < 1 << 52:  # sums stay exact in double precision, which multiplies faster
                queries, vectors = queries.astype(float), vectors.astype(float)
            index, ids, labels = NormIndex(vectors), held["id"].to_numpy(), held["label"].to_numpy()
            for query, own, label, windows in zip(queries, asked["id"].to_pylist(), asked["label"].to_pylist(), asked["windows"].to_pylist()):
                limits = [(-np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"]) for w in windows]
                allowed = ((labels == label) == same_label) & (ids != own)
                for window, (found, scores) in zip(windows, fill_windows(index, ids, allowed, query, limits, k)):
                    out += [(own, window["high"], int(i), int(s)) for i, s in zip(found, scores)]
        columns = list(zip(*out)) or [()] * 4
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("anchor_id", "high", "id", "score"), columns)})

    cells = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
    return cells.applyInArrow(join, "anchor_id long, high long, id long, score long")


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives the best negatives that score nearly as high.

    Both tables have ``id`` long, ``label`` and ``terms``, an array of whole numbers; scores
    are inner products and must fit in a long. Positives are the first ``positives`` other
    rows of the anchor's label, highest score first and ties by smaller id. Negatives are the
    first ``negatives`` rows of another label that score at most as high as the positive
    and at least ``percent`` percent of that. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; fewer rows, or none, where fewer
    exist, so a positive of negative score has no negatives. Rows with a null take no part.
    Of rows that repeat an id the one with the smallest label and terms counts. Missing
    components count as zero, other columns are ignored.
    """
    single = lambda df: df.dropna(subset=["id", "label", "terms"]).groupBy("id").agg(F.min(F.struct("label", "terms")).alias("row")).select("id", "row.label", "row.terms")
    anchors, rows = stored(single(anchors), "anchors"), stored(single(rows), "rows")
    limit = F.lit(None).cast("long")
    anywhere = F.array(F.struct(limit.alias("low"), limit.alias("high")))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = _threshold_join(anchors.withColumn("windows", anywhere), rows, positives, same_label=True)
    best = best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    best = stored(best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("high")), "positives")

    low = F.expr(f"high div 100 * {percent} + (high % 100 * {percent} + 99) div 100").alias("low")  # no overflow
    windows = best.where("high >= 0").select("anchor_id", F.struct(low, "high").alias("window")).groupBy("anchor_id").agg(F.collect_set("window").alias("windows"))
    asked = stored(anchors.join(windows, anchors["id"] == windows["anchor_id"]).drop("anchor_id"), "windows")
    near = _threshold_join(asked, rows, negatives, same_label=False)
    first = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    named = near.select("anchor_id", "high", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(named, ["anchor_id", "high"]).select("anchor_id", "positive_id", "rank", "negative_id", F.col("high").alias("positive_score"), "negative_score")


def embedding_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, embedding, label) for those whose id is divisible by 100.

    Components become floor(256 x); rows with a null label and null vectors or those with
    null or non-finite components take no part.
    """
    valid = vectors.where(is_finite_vector(F.col("embedding")))
    rows = valid.select(F.col("vec_id").alias("id"), "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("terms"))
    return hard_negatives(rows.where("id % 100 = 0"), rows)
