"""Schemas of the input tables and their readers.

Every reader names its schema explicitly, so nothing is inferred from the
files and partition values such as a dataset called ``007`` stay strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUG_ROWS_SCHEMA = T.StructType([
    T.StructField("bug_id", T.LongType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("changed", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

NAME_LEXICON_SCHEMA = T.StructType([T.StructField("token", T.StringType())])

LANGUAGE_SAMPLES_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

STORED_METRICS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "bug_rows": BUG_ROWS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "name_lexicon": NAME_LEXICON_SCHEMA,
    "language_samples": LANGUAGE_SAMPLES_SCHEMA,
    "stored_metrics": STORED_METRICS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_bug_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bug_rows")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def read_name_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_lexicon")


def read_language_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "language_samples")


def read_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_metrics")


def read_lexicon_text(spark: SparkSession, path: str) -> DataFrame:
    """A name lexicon kept as a text file, one entry per line, as ``(token)``."""
    return spark.read.text(path).withColumnRenamed("value", "token")
