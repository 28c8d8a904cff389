"""Current state of each bug from repeated export slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ("product", "component", "assignee", "status", "resolution", "summary")


def latest_state(rows: DataFrame) -> DataFrame:
    """One row per (dataset, bug_id): the row with the greatest ``changed``,
    then the greatest ``fetched_at``, then the greatest ``STATE_COLUMNS`` in order.

    The choice is a ``max`` over a struct of those fields: partial maxima are
    taken before the shuffle, and a bug exported many times never gathers its
    rows in one place. ``versions`` counts the rows of the key.
    """
    state = F.struct("changed", "fetched_at", *STATE_COLUMNS)
    grouped = rows.groupBy("dataset", "bug_id").agg(F.max(state).alias("s"), F.count(F.lit(1)).alias("versions"))
    return grouped.select("dataset", "bug_id", *[f"s.{c}" for c in STATE_COLUMNS], "s.changed", "s.fetched_at", "versions")


def source_key() -> Column:
    """Identity of the slice a row came from: its export file and fetch time."""
    return F.concat_ws("@", F.col("export_file"), F.col("fetched_at").cast("string"))


def row_counts(rows: DataFrame) -> DataFrame:
    """How often each row of each slice occurs, a row being known by a hash:
    ``(dataset, source, bug_id, row, n)``."""
    row = F.xxhash64("changed", *STATE_COLUMNS).alias("row")
    return rows.groupBy("dataset", source_key().alias("source"), "bug_id", row).agg(F.count(F.lit(1)).alias("n"))


def new_counts(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """The part of the ``incoming`` row counts that goes beyond those already ``applied``."""
    key = ["dataset", "source", "bug_id", "row"]
    before = applied.groupBy(*key).agg(F.sum("n").alias("before"))
    added = incoming.join(before, key, "left").withColumn("n", F.col("n") - F.coalesce("before", F.lit(0)))
    return added.where("n > 0").drop("before")


def merge_states(current: DataFrame, incoming: DataFrame, added: DataFrame) -> DataFrame:
    """Upsert ``incoming`` bug rows into ``current`` states.

    A state is replaced only by one that is greater in the order of
    :func:`latest_state`, so an older slice arriving late never overwrites a
    newer state. ``versions`` grows by the row counts in ``added``.
    """
    state = F.struct("changed", "fetched_at", *STATE_COLUMNS)
    none = F.lit(0).cast("long").alias("versions")
    parts = current.select("dataset", "bug_id", state.alias("s"), "versions")
    parts = parts.unionByName(incoming.select("dataset", "bug_id", state.alias("s"), none))
    parts = parts.unionByName(added.select("dataset", "bug_id", F.col("n").alias("versions")), allowMissingColumns=True)
    merged = parts.groupBy("dataset", "bug_id").agg(F.max("s").alias("s"), F.sum("versions").alias("versions"))
    return merged.select("dataset", "bug_id", *[f"s.{c}" for c in STATE_COLUMNS], "s.changed", "s.fetched_at", "versions")
