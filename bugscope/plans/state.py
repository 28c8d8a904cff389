"""Current state of every bug, kept as a table keyed by dataset and bug_id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugscope.operators import counts, lifecycle, people
from bugscope.operators.rows import profiled_rows
from bugscope.operators.state import STATE_COLUMNS, latest_state, merge_states, new_counts, row_counts, source_key
from bugscope.session import fresh_dir
from bugscope.sources.tables import read_bug_rows
from bugscope.sources.writers import read_batches, stage, write_batch

OUTPUT_COLUMNS = ("dataset", "bug_id", *STATE_COLUMNS, "changed", "fetched_at", "versions")

STATE_SCHEMA = T.StructType([
    T.StructField("bug_id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in STATE_COLUMNS],
    T.StructField("changed", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("versions", T.LongType()),
    T.StructField("dataset", T.StringType()),
])

APPLIED_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("bug_id", T.LongType()),
    T.StructField("row", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("dataset", T.StringType()),
])

MERGED_SCHEMA = T.StructType([T.StructField("dataset", T.StringType())])


def upsert_current_state(spark: SparkSession, table: str, slices: DataFrame, merge_id: int | None = None) -> None:
    """Merge bug-row ``slices`` into the current-state table at ``table``.

    The merge reads the newest states of the datasets that the slices touch and
    writes them as a new version, then lists those datasets under the merge's
    number; readers take each dataset's newest listed version, so a merge that
    stops midway is never seen and a repeated one replaces its leftovers. A
    record of applied rows beside the states keeps ``versions`` exact when a
    slice is applied again or arrives in parts. Identical rows of one slice must
    arrive together: in a later part they look like the same rows again.
    ``merge_id`` must rise from merge to merge, and a repeated merge must bring the same
    slices; it defaults to a number under which nothing was ever written, so what a
    stopped merge left behind is never taken for another's. Datasets without new rows
    are left as they are.
    """
    merges = read_batches(spark, f"{table}/merges", MERGED_SCHEMA)
    if merge_id is None:
        merge_id = unused_number(merges, *(read_batches(spark, f"{table}/{part}", schema) for part, schema in (("applied", APPLIED_SCHEMA), ("states", STATE_SCHEMA))))
    merges = merges.where(F.col("batch_id") < merge_id)
    incoming = profiled_rows(slices)
    applied = read_batches(spark, f"{table}/applied", APPLIED_SCHEMA).join(merges, ["dataset", "batch_id"], "left_semi")
    applied = applied.join(incoming.select("dataset", source_key().alias("source")).distinct(), ["dataset", "source"], "left_semi")
    write_batch(new_counts(row_counts(incoming), applied), f"{table}/applied", merge_id, ("dataset",))

    added = read_batches(spark, f"{table}/applied", APPLIED_SCHEMA).where(F.col("batch_id") == merge_id)
    # A few names, looked up once for all steps. Sent to every task, they leave the rows of a large dataset where they are.
    touched = F.broadcast(stage(spark, added.select("dataset").distinct(), fresh_dir(spark, "touched-datasets")))
    current = newest_version(spark, f"{table}/states", STATE_SCHEMA, merges).join(touched, "dataset", "left_semi")
    merged = merge_states(current, incoming.join(touched, "dataset", "left_semi"), added)
    write_batch(merged, f"{table}/states", merge_id, ("dataset",))
    write_batch(touched, f"{table}/merges", merge_id)


def unused_number(*tables: DataFrame) -> int:
    """A batch number above all that ``tables`` hold."""
    used = reduce(DataFrame.union, (t.select("batch_id") for t in tables)).agg(F.max("batch_id")).first()[0]
    return 0 if used is None else used + 1


def newest_version(spark: SparkSession, table: str, schema: T.StructType, merges: DataFrame) -> DataFrame:
    """The rows of ``table`` that the last listed merge of each dataset wrote."""
    newest = merges.groupBy("dataset").agg(F.max("batch_id").alias("batch_id"))
    return read_batches(spark, table, schema).join(F.broadcast(newest), ["dataset", "batch_id"], "left_semi")


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    """Every bug's state after the last complete merge of its dataset."""
    merges = read_batches(spark, f"{table}/merges", MERGED_SCHEMA)
    return newest_version(spark, f"{table}/states", STATE_SCHEMA, merges).select(*OUTPUT_COLUMNS)


def bug_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all bug rows into a fresh current-state table and read it back."""
    work = fresh_dir(spark, "current-state")
    upsert_current_state(spark, f"{work}/table", read_bug_rows(spark, folder))
    return read_current_state(spark, f"{work}/table")


def current_states(spark: SparkSession, folder: str) -> DataFrame:
    """Current states computed directly from the bug rows, without a table."""
    return latest_state(profiled_rows(read_bug_rows(spark, folder)))


def current_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.status_counts(current_states(spark, folder)).select(
        "dataset", "total", "open", "closed", "fixed", "invalid"
    )


def assignee_workload(spark: SparkSession, folder: str) -> DataFrame:
    return people.assignee_workload(current_states(spark, folder))


def time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.time_to_close(profiled_rows(read_bug_rows(spark, folder)))


def open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.open_backlog(profiled_rows(read_bug_rows(spark, folder)))
