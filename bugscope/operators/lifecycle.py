"""How bugs move through their states over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.functions import is_closed, is_open
from bugscope.operators.state import STATE_COLUMNS

DAY_MICROS = 86_400_000_000


def time_to_close(rows: DataFrame) -> DataFrame:
    """Per dataset and year of closing: bugs closed and the median days they were open.

    A bug opens at its first change in an open status and closes at its first
    later change in a closed one; a later reopening changes nothing, nor do
    repeated rows. Bugs that lack either are left out.
    """
    bug = ["dataset", "bug_id"]
    opened = rows.where(is_open()).groupBy(*bug).agg(F.min("changed").alias("opened"))
    later = rows.where(is_closed()).select(*bug, "changed").join(opened, bug).where("changed > opened")
    closed = later.groupBy(*bug).agg(F.min("changed").alias("closed"), F.min("opened").alias("opened"))
    micros = F.timestamp_diff("MICROSECOND", F.col("opened"), F.col("closed"))
    return closed.groupBy("dataset", F.year("closed").alias("year")).agg(
        F.count(F.lit(1)).alias("bugs"), (F.median(micros) / DAY_MICROS).alias("median_days")
    )


def open_backlog(rows: DataFrame) -> DataFrame:
    """Per dataset and month: bugs known at its end, and how many of them were open and closed.

    Each bug's last state in a month is compared with its state before, so a
    month's changes add up to small steps; their running sums give the backlog.
    Months without changes are filled in from the first to the last.
    """
    month = F.trunc("changed", "month").alias("month")
    state = F.struct("changed", "fetched_at", *STATE_COLUMNS)
    last = rows.groupBy("dataset", "bug_id", month).agg(F.max(state)["status"].alias("status"))
    flags = last.select("dataset", "bug_id", "month", is_open().cast("int").alias("open"), is_closed().cast("int").alias("closed"))
    history = Window.partitionBy("dataset", "bug_id").orderBy("month")
    step = lambda c: (F.col(c) - F.coalesce(F.lag(c).over(history), F.lit(0))).alias(c)
    first = F.when(F.row_number().over(history) == 1, 1).otherwise(0).alias("known")
    steps = flags.select("dataset", "month", first, step("open"), step("closed"))
    monthly = steps.groupBy("dataset", "month").agg(*[F.sum(c).alias(c) for c in ("known", "open", "closed")])
    span = monthly.groupBy("dataset").agg(F.min("month").alias("a"), F.max("month").alias("b"))
    months = span.select("dataset", F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    line = Window.partitionBy("dataset").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(monthly, ["dataset", "month"], "left").select("dataset", "month", *[F.coalesce(F.sum(c).over(line), F.lit(0)).alias(c) for c in ("known", "open", "closed")])
