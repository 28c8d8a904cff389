"""Data-quality queries over bug exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import quality
from bugscope.operators.rows import profiled_rows, with_dataset
from bugscope.sources.tables import read_bug_rows


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows(profiled_rows(read_bug_rows(spark, folder)))


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.field_completeness(with_dataset(read_bug_rows(spark, folder)))


def product_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_case_variants(profiled_rows(read_bug_rows(spark, folder)))


def export_duplication(spark: SparkSession, folder: str) -> DataFrame:
    return quality.export_duplication(with_dataset(read_bug_rows(spark, folder)))


def duplicate_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_summaries(profiled_rows(read_bug_rows(spark, folder)))
