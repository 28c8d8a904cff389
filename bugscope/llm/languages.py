"""Language of each text as a mixture: n-gram models weighted by expectation-maximisation.

Every word gets a likelihood under each learned language from its letter
trigrams. Expectation-maximisation then finds the shares of the languages that
explain a text's words best, and a further language joins the text's set only if
it raises the likelihood by more than a penalty that grows with the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.batches import slices
from bugscope.llm.words import joined_bytes

#: Trigrams are hashed to so many codes.
CODES = 1 << 16
#: Steps of expectation-maximisation, and log-likelihood that one more language must add for each log(words).
STEPS, PENALTY = 12, 2.0
#: Words that a text is taken to have in each language before any is read; draws scores of short texts to the middle.
PRIOR_WORDS = 0.25
NO_LANGUAGE = "und"

_symbols = np.arange(256, dtype=np.uint32)
_symbols[65:91] += 32
_symbols[:97] *= (_symbols[:97] >= 97).astype(np.uint32)  # A-Z are above 96 by now
_symbols[123:128] = 0
_letter = regex.compile(r"\p{L}").search


def word_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram codes around every letter byte, where each word's begin, and the text of each word."""
    data, edges = joined_bytes(texts)
    here = _symbols[data]
    before, after = np.zeros_like(here), np.zeros_like(here)
    before[1:], after[:-1] = here[:-1], here[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    before[inner] = after[inner - 1] = 0
    inside = np.flatnonzero(here)
    codes = (((before * 257 + here) * 257 + after) * np.uint32(0x9E3779B1))[inside] >> np.uint32(16)
    starts = np.flatnonzero(before[inside] == 0)
    text = np.searchsorted(edges, inside[starts], side="right") - 1
    return codes, starts, text


def learn_languages(samples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and the log-probabilities of all trigram codes, one row per language.

    ``samples`` has text and lang; rows without either are left out. Counts cover all
    rows: each task adds up its own, and the driver gets one number per language and code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                codes, starts, text = word_trigrams(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                names = langs.dictionary.to_pylist()
                of_code = np.repeat(langs.indices.to_numpy()[text], np.diff(np.append(starts, len(codes))))
                sums = np.bincount(of_code * CODES + codes, minlength=len(names) * CODES).reshape(-1, CODES)
                for name, row in zip(names, sums):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])], names=["lang", "code", "n"])

    usable = samples.where("text is not null and lang is not null").select("text", "lang")
    counts = usable.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), CODES), 0.1)
    np.add.at(table, (np.searchsorted(names, counts["lang"]) if names else [], counts["code"].to_numpy(dtype=np.int64)), counts["n"].to_numpy(dtype=float))
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def language_shares(likelihood: np.ndarray, text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood of its words under them.

    ``likelihood`` has a row per language and a column per word, ``text`` the number of
    each word's text in rising order without gaps, ``allowed`` a column per text.
    """
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    counts = np.diff(np.append(starts, len(text)))
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(STEPS):
        parts = likelihood * shares[:, text]
        total = parts.sum(axis=0)
        parts /= total
        shares = np.add.reduceat(parts, starts, axis=1) / counts.astype(np.float32)
    return shares, np.add.reduceat(np.log(total.astype(np.float64)), starts)


def choose_languages(logs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Shares of the languages chosen for each text; a language outside the text's set has none."""
    highest = logs.max(axis=0)
    likelihood = np.maximum(np.exp(logs - highest), np.float32(1e-30))
    counts = np.bincount(text)
    every = np.ones((len(logs), len(counts)), dtype=np.float32)
    full, best = language_shares(likelihood, text, every)
    order = np.argsort(-full, axis=0, kind="stable")
    rank = np.argsort(order, axis=0, kind="stable")
    chosen = np.zeros_like(full)
    price = PENALTY * np.log(counts + 1.0)
    score = np.full(len(counts), -np.inf)
    open_texts = np.arange(len(counts))
    for size in range(1, len(logs) + 1):
        # No larger set can explain more than all languages do.
        open_texts = open_texts[best[open_texts] - size * price[open_texts] > score[open_texts]]
        if not open_texts.size:
            break
        number = np.full(len(counts), -1)
        number[open_texts] = np.arange(len(open_texts))
        words = number[text] >= 0
        shares, found = language_shares(likelihood[:, words], number[text][words], rank[:, open_texts] < size)
        found = found - size * price[open_texts]
        better = found > score[open_texts]
        score[open_texts[better]] = found[better]
        chosen[:, open_texts[better]] = shares[:, better]
    return chosen


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Every row of ``docs`` with the main language of its whole text and that language's share.

    Adds lang_pred string and score double from 0 to 1, replacing columns of those
    names. A text that is null or has no letter gets ``und`` and 0, as does every text
    if no language was learned. Ties go to the language whose name comes first.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*kept)
    shared = docs.sparkSession.sparkContext.broadcast(table)  # one row of codes per language, whatever the data

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                best, score = main_language(part.column("text"), shared.value)
                lang = [names[i] if i >= 0 else NO_LANGUAGE for i in best]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())], names=[*kept, "lang_pred", "score"])

    return rows.mapInArrow(identify, docs.select(*kept).schema.add("lang_pred", "string").add("score", "double"))


def main_language(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each text's main language, -1 where there is none, and its share."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    codes, starts, text = word_trigrams(texts)
    if len(table) and len(starts):
        some, number = np.unique(text, return_inverse=True)
        logs = np.stack([np.add.reduceat(row[codes], starts) for row in table])
        words = np.bincount(number)
        shares = (choose_languages(logs, number) * words + PRIOR_WORDS) / (words + PRIOR_WORDS * len(table))
        best[some], score[some] = shares.argmax(axis=0), shares.max(axis=0)
    silent = [i for i, t in enumerate(texts.to_pylist()) if not t or not _letter(t)]
    best[silent], score[silent] = -1, 0
    score[best < 0] = 0
    return best, score


def is_held_out(one_in: int, remainder: int) -> Column:
    """True for the documents that are kept from learning, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % one_in == remainder, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learned from four fifths of those with a known one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", is_held_out(5, 0))
    names, table = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), names, table).drop("text")
