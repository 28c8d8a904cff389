"""Language identification of bug summaries, learned from labelled samples.

Counts and profiles use a model of all labelled samples. To judge the method,
samples whose ``sample_id % 5`` is 0 are held out from another model, which the
others train.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.operators import language
from bugscope.operators.rows import profiled_rows
from bugscope.sources.tables import read_bug_rows, read_language_samples

HOLD_OUT_MODULUS = 5


def held_out_fold() -> Column:
    return F.col("sample_id") % HOLD_OUT_MODULUS == 0


def trained_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    """A model trained on all labelled samples."""
    return language.train(language.training_rows(read_language_samples(spark, folder)))


def language_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The learned profiles as ``(lang, gram, weight)``: integer log-probabilities."""
    return trained_model(spark, folder).long_profiles()


def _labelled_held_out(spark: SparkSession, folder: str) -> DataFrame:
    samples = read_language_samples(spark, folder)
    train_part, test_part = language.held_out(samples, held_out_fold())
    model = language.train(train_part)
    labels = language.detect(model, test_part, ["sample_id"])
    return test_part.select("sample_id", "truth").join(labels, "sample_id")


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled_held_out(spark, folder).select("sample_id", "lang")


def language_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return language.accuracy(_labelled_held_out(spark, folder))


def count_by_language(spark: SparkSession, folder: str) -> DataFrame:
    model = trained_model(spark, folder)
    return language.count_by_language(model, profiled_rows(read_bug_rows(spark, folder)))
