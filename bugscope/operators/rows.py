"""Preparing bug rows for profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.functions import dataset_name


def with_dataset(bug_rows: DataFrame) -> DataFrame:
    """Add the ``dataset`` column named after each row's export file."""
    return bug_rows.withColumn("dataset", dataset_name("export_file"))


def profiled_rows(bug_rows: DataFrame) -> DataFrame:
    """Rows that profiling counts: those with a change time, labelled with
    their dataset. Repeated rows and repeated bug ids all stay."""
    return with_dataset(bug_rows.filter(F.col("changed").isNotNull()))
