"""Language identification of short texts with character n-grams.

A multinomial naive Bayes model: for each language, the log-probability of
every 2- and 3-character gram seen in training (every letter is part of
some 2-gram, with a neighbour or a padding space), with add-one smoothing
over the shared gram vocabulary, plus a log prior from the number of
training texts.
Weights are stored as integers (millionths of a nat) so that sums do not
depend on the order in which partitions add them up.

Scoring sends the profile to every task, which looks up the grams of a batch of
texts at once and sums them per text, so that no row per gram is ever made. Only
a profile of more than ``MOST_GRAMS`` grams stays a table: texts are then exploded
into their grams and joined with it. Texts are compared case-insensitively; anything that is
not a letter or a combining mark separates words. A text without letters has
no grams and gets no label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.functions import summary_text
from bugscope.session import fresh_dir
from bugscope.sources.writers import stage

GRAM_SIZES = (2, 3)
SCALE = 1_000_000

#: Profiles of up to so many grams are sent to every task.
MOST_GRAMS = 1_000_000

#: Characters that are looked up at once.
CHARACTERS = 500_000


def letters_only(text: Column) -> Column:
    """Lower-cased words separated by single spaces and padded with one space
    on each side; NULL when the text holds no letter."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")
    return F.when(text.rlike(r"\p{L}"), F.concat(F.lit(" "), F.trim(words), F.lit(" ")))


def text_grams(text: Column, sizes: Sequence[int] = GRAM_SIZES) -> Column:
    """All character grams of the given sizes of the padded text, with
    repeats, except the lone space. Overlapping grams come from one
    zero-width look-ahead match per position, so the work is linear in the
    length of the text."""
    padded = letters_only(text)
    arrays = [F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))"), 1) for n in sizes]
    return F.filter(F.flatten(F.array(*arrays)), lambda g: g != " ")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted language codes, the per-language log priors
    and unseen-gram weights, and the profile table ``(gram, w0, w1, ...)``
    with one weight column per language, in the order of ``languages``."""

    languages: tuple[str, ...]
    priors: tuple[int, ...]
    unseen: tuple[int, ...]
    profiles: DataFrame

    def long_profiles(self) -> DataFrame:
        """The profile as ``(lang, gram, weight)`` rows."""
        entries = F.array(*[
            F.struct(F.lit(x).alias("lang"), F.col(f"w{i}").alias("weight")) for i, x in enumerate(self.languages)
        ])
        return self.profiles.select("gram", F.inline(entries)).select("lang", "gram", "weight")


def training_rows(samples: DataFrame) -> DataFrame:
    """Labelled rows usable for training: label trimmed and lower-cased."""
    return samples.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        F.lower(F.trim("lang")).alias("lang"), "text"
    ).filter(F.col("lang") != "")


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, gram, c)`` of ``(lang, text)`` rows. Tasks count the grams of many
    texts at once, so that no row per gram is ever made."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            portion = frame["padded"].str.len().cumsum() // CHARACTERS
            for (lang, _), texts in frame["padded"].groupby([frame["lang"], portion]):
                points = code_points("".join(texts))
                for size in GRAM_SIZES:
                    codes, c = np.unique(gram_codes(points, size), return_counts=True)
                    grams = pd.DataFrame({"lang": lang, "gram": [gram_text(x, size) for x in codes.tolist()], "c": c})
                    # Only where one text ends and the next begins do two spaces meet.
                    yield grams[~grams["gram"].str.contains("  ", regex=False)]

    padded = labelled.select("lang", letters_only(F.col("text")).alias("padded")).where("padded is not null")
    counted = padded.mapInPandas(count, "lang string, gram string, c long")
    return counted.groupBy("lang", "gram").agg(F.sum("c").alias("c"))


def train(labelled: DataFrame) -> LanguageModel:
    """Learn profiles from ``(lang, text)`` rows.

    Gram counts are a distributed aggregate, written once: the totals and the profile
    both read them. The profile has one row per gram with one weight per language
    and is written too, since scoring joins with it. One job
    brings back the language list, the per-language totals and the
    vocabulary size, a handful of numbers bounded by the number of languages.
    """
    spark = labelled.sparkSession
    counts = stage(spark, gram_counts(labelled), fresh_dir(spark, "gram-counts"))
    zero = F.lit(0).cast("long")
    per_lang = (
        counts.groupBy("lang").agg(F.sum("c").alias("grams"), zero.alias("docs"), zero.alias("vocabulary"))
        .unionByName(labelled.groupBy("lang").agg(zero.alias("grams"), F.count(F.lit(1)).alias("docs"), zero.alias("vocabulary")))
        .unionByName(counts.agg(F.lit(None).cast("string").alias("lang"), zero.alias("grams"), zero.alias("docs"),
                                F.count_distinct("gram").alias("vocabulary")))
    )
    stats = per_lang.groupBy("lang").agg(
        F.sum("grams").alias("grams"), F.sum("docs").alias("docs"), F.sum("vocabulary").alias("vocabulary")
    ).collect()
    vocabulary = sum(r["vocabulary"] for r in stats if r["lang"] is None)
    stats = [r for r in stats if r["lang"] is not None]
    languages = tuple(sorted(r["lang"] for r in stats if r["grams"] > 0))
    totals = {r["lang"]: r["grams"] for r in stats}
    docs = {r["lang"]: r["docs"] for r in stats}
    wide = counts.groupBy("gram").pivot("lang", list(languages)).agg(F.first("c"))
    all_docs = sum(docs[x] for x in languages)
    priors = tuple(int(round(SCALE * math.log(docs[x] / all_docs))) for x in languages)
    denominators = [totals[x] + vocabulary for x in languages]
    unseen = tuple(int(round(SCALE * math.log(1.0 / d))) for d in denominators)
    weights = [
        F.round(F.lit(float(SCALE)) * F.log((F.coalesce(F.col(x), F.lit(0)) + 1) / F.lit(float(d)))).cast("long").alias(f"w{i}")
        for i, (x, d) in enumerate(zip(languages, denominators))
    ]
    # Written once: Spark knows the size of a file and picks the scoring join by it.
    profiles = stage(spark, wide.select("gram", *weights), fresh_dir(spark, "language-profiles"))
    return LanguageModel(languages, priors, unseen, profiles)


def best_language(scores: Column, languages: Sequence[str]) -> Column:
    """The language with the highest score, ties broken by language code."""
    ranked = F.sort_array(F.array(*[
        F.struct((-scores[i]).alias("neg"), F.lit(x).alias("lang")) for i, x in enumerate(languages)
    ]))
    return ranked[0]["lang"]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)


def gram_codes(points: np.ndarray, size: int) -> np.ndarray:
    """One number for the gram of ``size`` characters, at most three, that starts at each place."""
    codes = np.zeros(max(len(points) - size + 1, 0), np.int64)
    for i in range(size):
        codes |= points[i:i + len(codes)] << 21 * i
    return codes


def gram_text(code: int, size: int) -> str:
    """The gram of ``size`` characters with this number."""
    return "".join(chr(code >> 21 * i & 0x1FFFFF) for i in range(size))


class GramTable:
    """The profile as sorted gram codes and a row of weights for each, then one for unseen grams."""

    def __init__(self, model: LanguageModel):
        table = model.profiles.toArrow()
        weights = np.column_stack([table.column(f"w{i}").to_numpy() for i in range(len(model.languages))])
        codes = np.array([gram_codes(code_points(g), len(g))[0] for g in table.column("gram").to_pylist()], np.int64)
        order = np.argsort(codes)
        self.codes, self.weights = codes[order], np.vstack([weights[order], model.unseen]).astype(np.int64)
        self.priors, self.languages = np.array(model.priors), np.array(model.languages, object)

    def weigh(self, texts: list[str]) -> np.ndarray:
        """The best language of each padded text; ties go to the first."""
        ends = np.cumsum([len(t) for t in texts])
        starts = np.concatenate([[0], ends[:-1]])
        points = code_points("".join(texts))
        sums = np.zeros((len(points), len(self.languages)), np.int64)
        for size in GRAM_SIZES:
            codes = gram_codes(points, size)
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            at[self.codes[at] != codes] = len(self.codes)
            sums[:len(codes)] += self.weights[at]
            # Grams that run over the end of a text are none of its own.
            for i in range(1, size):
                over = ends - i
                over = over[over < len(codes)]
                sums[over] -= self.weights[at[over]]
        return self.languages[np.argmax(np.add.reduceat(sums, starts) + self.priors, axis=1)]

    def detect(self, padded: pd.Series) -> pd.Series:
        """The language of each padded text, NULL for NULL."""
        found = pd.Series(None, padded.index, object)
        texts = padded.dropna()
        portion = texts.str.len().cumsum() // CHARACTERS
        for _, some in texts.groupby(portion):
            found[some.index] = self.weigh(some.tolist())
        return found


def score(model: LanguageModel, texts: DataFrame, keys: Sequence[str], text_col: str = "text",
          carry: Sequence[str] = ()) -> DataFrame:
    """Label each row of ``texts`` (unique on ``keys``) with its most likely
    language. ``carry`` columns are constant per key and kept. Rows whose text
    has no letter are absent from the result."""
    if not 0 < model.profiles.count() <= MOST_GRAMS:
        return score_by_join(model, texts, keys, text_col, carry)
    table = texts.sparkSession.sparkContext.broadcast(GramTable(model))

    def detect(padded: pd.Series) -> pd.Series:
        return table.value.detect(padded)

    # Called nondeterministic, it is not moved before an aggregate that leaves fewer texts.
    language = F.pandas_udf(detect, "string").asNondeterministic()(letters_only(F.col(text_col)))
    return texts.select(*keys, *carry, language.alias("lang")).where("lang is not null")


def score_by_join(model: LanguageModel, texts: DataFrame, keys: Sequence[str], text_col: str = "text",
                  carry: Sequence[str] = ()) -> DataFrame:
    """The same as :func:`score` with a profile of any size."""
    grams = texts.select(*keys, *carry, F.explode(text_grams(F.col(text_col))).alias("gram"))
    joined = grams.join(model.profiles, "gram", "left")
    n = len(model.languages)
    summed = joined.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in carry],
        F.count_if(F.col("w0").isNull()).alias("unseen"),
        *[F.sum(f"w{i}").alias(f"s{i}") for i in range(n)],
    )
    # Grams never seen in training weigh the smoothing floor of each language.
    scores = F.array(*[
        F.coalesce(F.col(f"s{i}"), F.lit(0)) + F.col("unseen") * F.lit(model.unseen[i]) + F.lit(model.priors[i])
        for i in range(n)
    ])
    return summed.select(*keys, *carry, best_language(scores, model.languages).alias("lang"))


def detect(model: LanguageModel, texts: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per key of ``texts`` with ``lang``, NULL when the text holds no letter."""
    labelled = score(model, texts, keys, text_col)
    return texts.select(*keys).join(labelled, list(keys), "left")


def held_out(samples: DataFrame, fold: Column) -> tuple[DataFrame, DataFrame]:
    """Split labelled samples: rows where ``fold`` is true are held out, one per
    sample_id; the others train."""
    train_part = training_rows(samples.filter(~fold))
    test_part = (
        samples.filter(fold & F.col("text").isNotNull())
        .dropDuplicates(["sample_id"])
        .select("sample_id", "text", F.lower(F.trim("lang")).alias("truth"))
    )
    return train_part, test_part


def accuracy(labelled: DataFrame) -> DataFrame:
    """Per true label: held-out samples, correctly labelled ones and their share."""
    return (
        labelled.filter(F.col("truth").isNotNull())
        .groupBy(F.col("truth").alias("lang"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.coalesce(F.col("lang") == F.col("truth"), F.lit(False))).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


def count_by_language(model: LanguageModel, rows: DataFrame) -> DataFrame:
    """Rows per dataset and detected summary language; summaries that are NULL,
    empty or without letters are dropped.

    Identical summaries of a dataset are scored once: rows are first counted
    per (dataset, summary), and each distinct text is keyed by two independent
    64-bit hashes for the scoring step, so the text itself is not copied into
    every gram row."""
    text = summary_text("summary")
    per_text = (
        rows.select("dataset", text.alias("text"))
        .filter(F.col("text").isNotNull())
        .groupBy("dataset", "text")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("k1", F.xxhash64("text"))
        .withColumn("k2", F.xxhash64(F.concat(F.lit("\u0001"), F.col("text"))))
    )
    labelled = score(model, per_text, ["dataset", "k1", "k2"], carry=["n"])
    return labelled.groupBy("dataset", F.col("lang").alias("key")).agg(F.sum("n").cast("long").alias("n"))
