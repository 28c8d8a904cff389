"""Training-corpus pipeline: from raw documents to tokens.

STAGES lists the steps in order. Each takes the session, the documents that its
predecessor kept and the folder of the input tables, and returns a table that is
written as Parquet and read again for the next one. All but the last return the
columns of ``documents`` and leave out any others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm import bpe, languages, minhash, mixing, quality
from bugscope.llm.components import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and those without a letter.

    Each other text counts as the labelled language that it is nearest to, so it stays. Without
    any labelled text nothing can be learned, and all texts with a letter stay.
    """
    names, table = languages.learn_languages(docs)
    if not names:
        return docs.select(COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    return languages.identify_languages(docs.select(COLUMNS), names, table).where(F.col("lang_pred") != languages.NO_LANGUAGE).select(COLUMNS)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rates below its threshold, as learned from ``labels``.

    Where no document has a label, or all labels are alike, nothing can be learned and all stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    known = labels.where("quality is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    if known.select("quality").distinct().count() < 2:
        return docs.select(COLUMNS)
    model = quality.learn_quality(docs, labels)
    return quality.rate_quality(docs.select(COLUMNS), model).where("predicted = 1").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates; rows without an id all stay.

    Of rows that repeat an id the first by text, language and source stays.
    """
    rows = docs.select(COLUMNS)
    kept = minhash.near_duplicate_groups(rows).where("kept and doc_id is not null").select("doc_id").distinct()
    first = rows.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*COLUMNS[1:])).alias("row"))
    return first.select("doc_id", "row.*").union(rows.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares, shuffled within shards."""
    rows = docs.select(*COLUMNS, mixing.word_count(F.col("text")).alias("size"))
    sized = stored(rows.select("doc_id", "source", "size"), "sizes")
    plan = mixing.plan_mix(sized, mixing.repeating_weights(sized))
    return mixing.draw_mix(mixing.with_shards(rows, plan)).select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_documents(docs.select("doc_id", "source", "text"), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
