"""Text quality by an additive model with pairwise terms.

Shallow trees are boosted in turn on one feature at a time, so that the model is
one lookup table over bins for each feature; the strongest pairs of features then
get tables of their own. A text's score is the sum of its table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.batches import slices
from bugscope.llm.languages import is_held_out
from bugscope.llm.minhash import shingle_sets
from bugscope.llm.words import hashed_words, joined_bytes

#: Most labelled texts that the model is fitted to; a larger number is sampled by a hash of the id.
TRAINING_ROWS = 20_000
#: Bins of a feature, passes over all features and pairs, step of each tree, and pairs that get a table.
BINS, PASSES, PAIR_PASSES, STEP, PAIRS, PAIR_BINS = 32, 150, 60, 0.1, 6, 8
#: Score from which a text counts as good.
GOOD = 0.7

#: Kinds of bytes whose share in a text is a feature.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "blanks": b" \t",
    "line_ends": b"\n\r",
    "sentence_marks": b".,;:?",
    "exclamations": b"!",
    "quotes_and_brackets": b"'\"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~-",
    "other_bytes": bytes(range(128, 256)),
}
FEATURES = ("words", "word_length", *BYTE_KINDS, "distinct_words", "distinct_pairs", "repeats")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text, one column for each of FEATURES; all zero for null and empty texts."""
    data, edges = joined_bytes(texts)
    size = np.diff(edges)
    words = hashed_words(texts)
    n = words.counts
    columns = [np.log1p(n), size / np.maximum(n, 1)]
    for kind in BYTE_KINDS.values():
        table = np.zeros(256, dtype=bool)
        table[list(kind)] = True
        sofar = np.append(0, np.cumsum(table[data]))
        columns.append((sofar[edges[1:]] - sofar[edges[:-1]]) / np.maximum(size, 1))
    for width in (1, 2):
        _, places = shingle_sets(texts, width)
        columns.append(np.diff(places) / np.maximum(n - width + 1, 1) * (n > 0))
    text = np.repeat(np.arange(len(n)), n)
    again = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    columns.append(np.bincount(text[1:][again], minlength=len(n)) / np.maximum(n, 1))
    return np.stack(columns, axis=1)


class AdditiveModel(NamedTuple):
    """Cuts between the bins of each feature and the tables that are added up."""

    start: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row."""
        total = np.full(len(features), self.start)
        for column, cuts, table in zip(features.T, self.cuts, self.tables):
            total += table[np.searchsorted(cuts, column, side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            bins = [np.searchsorted(self.pair_cuts[i], features[:, i], side="right") for i in (a, b)]
            total += table[bins[0], bins[1]]
        return 1 / (1 + np.exp(-total))


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of a row of bins in two."""
    left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    all_s, all_w = slope.sum(), weight.sum()
    gain = left_s**2 / (left_w + 1) + (all_s - left_s) ** 2 / (all_w - left_w + 1) - all_s**2 / (all_w + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values that a tree of a few leaves gives the bins of one feature."""
    parts = [(0, len(slope))]
    while len(parts) < leaves:
        (gain, cut), (a, b) = max(((_best_cut(slope[a:b], weight[a:b]), (a, b)) for a, b in parts), key=lambda x: x[0][0])
        if gain <= 0:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    values = np.zeros(len(slope))
    for a, b in parts:
        values[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return values


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts each of two features once."""
    s, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))
    gain = np.zeros((len(slope) - 1, slope.shape[1] - 1))
    parts = []
    for rows in (slice(1, -1), None):
        for columns in (slice(1, -1), None):
            quarter = []
            for x in (s, w):
                top = x[1:-1, 1:-1]
                part = top
                if rows is None:
                    part = x[-1:, 1:-1] - top
                if columns is None:
                    part = (x[1:-1, -1:] - top) if rows is not None else x[-1, -1] - x[-1:, 1:-1] - x[1:-1, -1:] + top
                quarter.append(part)
            parts.append(quarter)
            gain += quarter[0] ** 2 / (quarter[1] + 1)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    values = np.zeros(slope.shape)
    for (quarter_s, quarter_w), (i, j) in zip(parts, ((0, 0), (0, 1), (1, 0), (1, 1))):
        values[[slice(None, a + 1), slice(a + 1, None)][i], [slice(None, b + 1), slice(b + 1, None)][j]] = quarter_s[a, b] / (quarter_w[a, b] + 1)
    return float(gain[a, b] - s[-1, -1] ** 2 / (w[-1, -1] + 1)), values


def fit_additive_model(features: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit tables to labelled rows; without rows of both labels every score is the share of good ones (a half without rows)."""
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    width = features.shape[1]
    quantiles = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) for c in features.T] if len(good) else [np.empty(0)] * width
    cuts, pair_cuts = quantiles(BINS), quantiles(PAIR_BINS)
    tables = [np.zeros(len(c) + 1) for c in cuts]
    if len(np.unique(good)) < 2:
        return AdditiveModel(start, cuts, tables, pair_cuts, [], [])
    bins = [np.searchsorted(c, x, side="right") for c, x in zip(cuts, features.T)]
    coarse = [np.searchsorted(c, x, side="right") for c, x in zip(pair_cuts, features.T)]
    total = np.full(len(good), start)

    def slopes(place: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        count = int(np.prod(shape))
        sums = (np.bincount(place, weights=x, minlength=count).reshape(shape) for x in (good - chance, chance * (1 - chance)))
        return tuple(sums)

    for _ in range(PASSES):
        for i, table in enumerate(tables):
            step = STEP * _tree(*slopes(bins[i], table.shape))
            table += step
            total += step[bins[i]]
    shape = lambda a, b: (len(pair_cuts[a]) + 1, len(pair_cuts[b]) + 1)
    place = lambda a, b: coarse[a] * shape(a, b)[1] + coarse[b]
    usable = [p for p in combinations(range(width), 2) if min(shape(*p)) > 1]
    gains = {p: _pair_tree(*slopes(place(*p), shape(*p)))[0] for p in usable}
    pairs = sorted(usable, key=lambda p: -gains[p])[:PAIRS]
    pair_tables = [np.zeros(shape(*p)) for p in pairs]
    for _ in range(PAIR_PASSES):
        for p, table in zip(pairs, pair_tables):
            step = STEP * _pair_tree(*slopes(place(*p), shape(*p)))[1]
            table += step
            total += step.ravel()[place(*p)]
    return AdditiveModel(start, cuts, tables, pair_cuts, pairs, pair_tables)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> AdditiveModel:
    """Model of ``labels.quality`` (0 or 1) for the texts of ``docs`` with the same doc_id.

    At most ``most`` labelled texts are measured, those with the smallest hash of their
    id; the driver gets a few numbers of each. Labels without id or quality are left out.
    """
    known = labels.where("quality is not null").select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), *map(pa.array, rows.T)], names=["doc_id", "quality", *FEATURES])

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    measured = labelled.mapInArrow(measure, "doc_id long, quality int, " + ", ".join(f"{name} double" for name in FEATURES))
    rows = measured.toPandas().sort_values(["doc_id", "quality", *FEATURES])
    return fit_additive_model(rows[list(FEATURES)].to_numpy(dtype=float), rows["quality"].to_numpy(dtype=float))


def rate_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Every row of ``docs`` with the quality of its whole text.

    Adds score double from 0 to 1 and predicted int, 1 from a score of GOOD on, replacing
    columns of those names. Null and empty texts are rated like any other, by features that
    are all zero.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = model.score(text_features(part.column("text")))
                new = [pa.array(score), pa.array((score >= GOOD).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*kept, "score", "predicted"])

    return docs.select(*kept).mapInArrow(rate, docs.select(*kept).schema.add("score", "double").add("predicted", "integer"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", is_held_out(4, 2).alias("held_out"))
    model = learn_quality(docs.where("not held_out"), spark.read.parquet(f"{folder}/labels.parquet"))
    return rate_quality(docs, model).drop("text")
