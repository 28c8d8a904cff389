"""The history of every bug from repeated export slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.operators.state import STATE_COLUMNS

CHANGE_COLUMNS = ("dataset", "bug_id", "changed", "fetched_at", *STATE_COLUMNS)


def known_changes(rows: DataFrame) -> DataFrame:
    """One row for each change time of a bug: the last fetched, then the one with the greatest ``STATE_COLUMNS``.

    A row that brings no new state stays, as a slice that arrives later can still set
    another state before it. Applying the same rows again changes nothing.
    """
    state = F.struct("fetched_at", *STATE_COLUMNS)
    return rows.groupBy("dataset", "bug_id", "changed").agg(F.max(state).alias("s")).select("dataset", "bug_id", "changed", "s.*")


def state_intervals(changes: DataFrame) -> DataFrame:
    """The states behind :func:`known_changes`, each from the time it was first seen until the next one."""
    bug = Window.partitionBy("dataset", "bug_id").orderBy("changed")
    state = F.struct(*STATE_COLUMNS)
    before = F.lag(state).over(bug)
    begins = changes.withColumn("begins", F.row_number().over(bug) == 1).withColumn("same", state.eqNullSafe(before))
    starts = begins.where("begins or not same").withColumnRenamed("changed", "valid_from")
    until = F.lead("valid_from").over(Window.partitionBy("dataset", "bug_id").orderBy("valid_from"))
    return starts.select("dataset", "bug_id", "valid_from", until.alias("valid_to"), *STATE_COLUMNS)
