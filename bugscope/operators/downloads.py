"""Planning and merging the downloads of trackers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.operators.ranking import distributed_rank
from bugscope.sources.exports import TEXT_FIELDS

#: Bugs that one download returns at most.
DOWNLOAD_BUGS = 10_000


def download_windows(rows: DataFrame, most: int = DOWNLOAD_BUGS) -> DataFrame:
    """Runs of days in which to download each dataset again, each as long as ``most`` bugs allow.

    A bug lies on the day of its last change. Windows leave no day out between a dataset's
    first and last bug; a day with more than ``most`` bugs is a window of its own and not
    ``complete``. Only counts by day are gathered, one number for each day of the calendar.
    """
    last = rows.groupBy("dataset", "bug_id").agg(F.to_date(F.max("changed")).alias("day"))
    daily = last.groupBy("dataset", "day").agg(F.count(F.lit(1)).alias("bugs"))
    span = daily.groupBy("dataset").agg(F.explode(F.sequence(F.min("day"), F.max("day"), F.expr("interval 1 day"))).alias("day"))
    every = span.join(daily, ["dataset", "day"], "left").select("dataset", F.struct("day", F.coalesce("bugs", F.lit(0)).alias("bugs")).alias("day"))
    days = every.groupBy("dataset").agg(F.array_sort(F.collect_list("day")).alias("days"))

    # The window that is being filled, and those before it.
    window = lambda first, end, bugs: F.struct(first.alias("from_day"), end.alias("to_day"), bugs.alias("bugs"))
    state = lambda done, first, end, bugs: F.struct(done.alias("done"), window(first, end, bugs).alias("open"))

    def place(s: Column, day: Column) -> Column:
        open_, n = s["open"], day["bugs"]
        fits = open_["bugs"].isNull() | (open_["bugs"] + n <= most)
        longer = state(s["done"], F.coalesce(open_["from_day"], day["day"]), day["day"], F.coalesce(open_["bugs"], F.lit(0)) + n)
        return F.when(fits, longer).otherwise(state(F.array_append(s["done"], open_), day["day"], day["day"], n))

    kind = "struct<from_day: date, to_day: date, bugs: bigint>"
    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.lit(None).cast(kind).alias("open"))
    windows = F.aggregate("days", start, place, lambda s: F.array_append(s["done"], s["open"]))
    numbered = days.select("dataset", F.posexplode(windows).alias("at", "window")).select("dataset", (F.col("at") + 1).alias("window_no"), "window.*")
    return numbered.select("dataset", F.col("window_no").alias("window"), "from_day", "to_day", "bugs", (F.col("bugs") <= most).alias("complete"))


def tracker_name(dataset: Column) -> Column:
    """The tracker that a dataset comes from: its name up to the first underscore."""
    return F.substring_index(dataset, "_", 1)


def merged_exports(accepted: DataFrame, partitions: int) -> DataFrame:
    """One complete export for each tracker from the parsed lines of its slices.

    Each bug keeps its last changed record (of several the greatest line), written anew with
    a plain number and quoted fields. ``position`` orders a tracker's lines by change time
    and number; lines are numbered in ``partitions`` slices, so no tracker is sorted in one task.
    """
    changed = F.date_format("changed", "yyyy-MM-dd HH:mm:ss")
    fields = [F.coalesce(c, F.lit("")) for c in TEXT_FIELDS] + [changed]
    quoted = [F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')) for f in fields]
    line = F.concat_ws(",", F.col("bug_id").cast("string"), *quoted).alias("line")
    records = accepted.select(tracker_name(F.col("dataset")).alias("tracker"), "bug_id", F.struct("changed", line).alias("record"))
    latest = records.groupBy("tracker", "bug_id").agg(F.max("record").alias("record")).select("tracker", "bug_id", "record.*")
    ranked = distributed_rank(latest, "tracker", [F.col("changed"), F.col("bug_id")], partitions, "position")
    return ranked.select("tracker", "bug_id", F.col("position").cast("long").alias("position"), "changed", "line")


def write_exports(exports: DataFrame, path: str) -> None:
    """Write each tracker's lines in order into one bzip2-compressed file below ``path``, without a header.

    A file is written by one task, which passes its sorted lines on and may spill them.
    """
    dealt = exports.repartition("tracker").sortWithinPartitions("tracker", "position")
    dealt.select("tracker", "line").write.partitionBy("tracker").option("compression", "bzip2").text(path)
