"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugscope.session import fresh_dir
from bugscope.sources.writers import stage


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them from 1.

    ``row_number() <= k`` is planned as a window group limit, which trims each
    partition to ``k`` rows per group before the shuffle, so no group is ever
    sorted whole. Without groups it is a plain top-k (``orderBy().limit(k)``,
    planned as a take-ordered), numbered afterwards over its ``k`` rows.
    """
    if not group:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def rank_all(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of each group in ``order`` from 1, distinct and gap-free.

    For small groups (a year or hour series) a window per group is enough;
    use :func:`distributed_rank` when a group can be large."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def distributed_rank(df: DataFrame, group: str, order: Sequence[Column], partitions: int,
                     rank_col: str = "rank") -> DataFrame:
    """Number every row of each ``group`` in ``order`` from 1 without sorting
    any group in one task. ``order`` must be a total order within a group.

    The rows are range-partitioned on (group, order) into ``partitions``
    sorted slices, so a large group spreads over many tasks. Inside a slice,
    ``monotonically_increasing_id`` numbers rows consecutively in sorted
    order. A small table of (slice, group) row counts, one row per slice and
    group, gives each slice the number of rows of its group in the slices
    before it; adding the row's position in its slice gives the rank. That
    table has at most ``partitions`` rows per group, a proven bound, so it is
    broadcast. The sorted slices are written once to the shared folder and both
    steps read that copy: slice borders are sampled, and would differ if they
    were planned twice.
    """
    spark = df.sparkSession
    sorted_rows = (
        df.repartitionByRange(partitions, F.col(group), *order)
        .sortWithinPartitions(F.col(group), *order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_rows = stage(spark, sorted_rows, fresh_dir(spark, "ranking"))
    slices = sorted_rows.groupBy("_slice", group).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(
        Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = slices.withColumn("_before", F.coalesce(before, F.lit(0))).select("_slice", group, "_first", "_before")
    return (
        sorted_rows.join(F.broadcast(offsets), ["_slice", group])
        .withColumn(rank_col, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int"))
        .drop("_slice", "_id", "_first", "_before")
    )
