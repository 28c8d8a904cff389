"""History of every bug, kept as a table of its known changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugscope.operators.history import CHANGE_COLUMNS, known_changes, state_intervals
from bugscope.operators.rows import profiled_rows
from bugscope.plans.state import MERGED_SCHEMA, STATE_SCHEMA, newest_version, unused_number
from bugscope.session import fresh_dir
from bugscope.sources.tables import read_bug_rows
from bugscope.sources.writers import read_batches, write_batch

CHANGES_SCHEMA = T.StructType([f for f in STATE_SCHEMA.fields if f.name in CHANGE_COLUMNS])


def merge_history(spark: SparkSession, table: str, slices: DataFrame) -> None:
    """Merge bug-row ``slices`` into the history at ``table``, in whatever order they arrive.

    The datasets that the slices touch are written as a new version and then listed;
    readers take the newest listed one, so a merge that stops midway is never seen. The
    same slices again change nothing.
    """
    merges = read_batches(spark, f"{table}/merges", MERGED_SCHEMA)
    changes = read_batches(spark, f"{table}/changes", CHANGES_SCHEMA)
    number = unused_number(merges, changes)
    incoming = profiled_rows(slices).select(*CHANGE_COLUMNS)
    known = newest_version(spark, f"{table}/changes", CHANGES_SCHEMA, merges).join(incoming.select("dataset").distinct(), "dataset", "left_semi")
    write_batch(known_changes(incoming.unionByName(known.select(*CHANGE_COLUMNS))), f"{table}/changes", number, ("dataset",))
    written = read_batches(spark, f"{table}/changes", CHANGES_SCHEMA).where(F.col("batch_id") == number)
    write_batch(written.select("dataset").distinct(), f"{table}/merges", number)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every state of every bug with the times from which and until which it held."""
    merges = read_batches(spark, f"{table}/merges", MERGED_SCHEMA)
    return state_intervals(newest_version(spark, f"{table}/changes", CHANGES_SCHEMA, merges))


def bug_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all bug rows into a fresh history and read it back."""
    table = f"{fresh_dir(spark, 'bug-history')}/table"
    merge_history(spark, table, read_bug_rows(spark, folder))
    return read_history(spark, table)
