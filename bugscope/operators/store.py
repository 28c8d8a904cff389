"""Views of the metric store and merges across datasets.

The store holds one row per scalar cell or histogram entry:
``(dataset, family, qualifier, key, n, written_at)``. A cell is
``(dataset, family, qualifier)``; a version of it is all its rows sharing one
``written_at``. Everything here reads the store, never the bug rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope import rules
from bugscope.operators.ranking import distributed_rank, rank_all, top_per_group

CELL = ("dataset", "family", "qualifier")


def latest_cells(store: DataFrame) -> DataFrame:
    """Rows of the latest version of every cell.

    The newest ``written_at`` per cell is a small aggregate (one row per cell);
    the store is then semi-joined with it, so a large histogram cell is never
    gathered into one task as a window would.
    """
    newest = store.groupBy(*CELL).agg(F.max("written_at").alias("written_at"))
    return store.join(newest, [*CELL, "written_at"], "left_semi")


def metrics_latest(store: DataFrame) -> DataFrame:
    """The store as reports read it, with ``metric`` for the qualifier."""
    return latest_cells(store).select(
        "dataset", "family", F.col("qualifier").alias("metric"), "key", "n", "written_at"
    )


def dataset_count(store: DataFrame) -> DataFrame:
    """Distinct datasets in the store, compared exactly."""
    return store.agg(F.count_distinct("dataset").alias("n"))


def global_totals(latest: DataFrame, scalars=rules.SCALAR_METRICS) -> DataFrame:
    """Sum of each scalar metric over datasets."""
    return (
        latest.filter(F.col("metric").isin(list(scalars)))
        .groupBy("metric")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def global_histograms(latest: DataFrame, histograms=rules.HISTOGRAM_METRICS) -> DataFrame:
    """Each histogram merged over datasets by summing per exact key."""
    return (
        latest.filter(F.col("metric").isin(list(histograms)))
        .groupBy("metric", "key")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def assignee_dataset_count(latest: DataFrame) -> DataFrame:
    """For each assignee key: the datasets whose latest user histogram holds
    it, and its summed bugs."""
    return (
        latest.filter(F.col("metric") == "bugs_per_user")
        .groupBy(F.col("key").alias("assignee"))
        .agg(F.count_distinct("dataset").alias("datasets"), F.sum("n").cast("long").alias("bugs"))
    )


def global_assignee_count(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("metric") == "bugs_per_user").agg(F.count_distinct("key").alias("n"))


def _scalar_sums(latest: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """One row with the summed value of each metric (0 when absent)."""
    return latest.filter(F.col("metric").isin(list(metrics))).agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("n"))), F.lit(0)).cast("long").alias(m) for m in metrics
    ])


def pct(part: str, whole: str):
    """100 * part / whole as a double, NULL when whole is 0."""
    return F.try_divide(F.col(part) * 100.0, F.col(whole).cast("double"))


def status_shares(latest: DataFrame) -> DataFrame:
    sums = _scalar_sums(latest, ("tot_bugs", "bugs_open", "bugs_closed"))
    return sums.select(
        F.col("tot_bugs").alias("total"), F.col("bugs_open").alias("open"), F.col("bugs_closed").alias("closed"),
    ).select("total", "open", "closed", pct("open", "total").alias("open_pct"), pct("closed", "total").alias("closed_pct"))


def resolution_shares(latest: DataFrame) -> DataFrame:
    sums = _scalar_sums(latest, ("bugs_closed", "bugs_fixed", "bugs_invalid"))
    return sums.select(
        F.col("bugs_closed").alias("closed"), F.col("bugs_fixed").alias("fixed"), F.col("bugs_invalid").alias("invalid"),
    ).select("closed", "fixed", "invalid", pct("fixed", "closed").alias("fixed_pct"), pct("invalid", "closed").alias("invalid_pct"))




def category_shares(latest: DataFrame) -> DataFrame:
    """Bugs per category and the remainder ``others`` (total minus the four,
    negative when categories overlap), as counts and shares of all bugs."""
    sums = _scalar_sums(latest, ("tot_bugs", *rules.CATEGORY_METRICS.values()))
    others = F.col("tot_bugs") - sum((F.col(m) for m in rules.CATEGORY_METRICS.values()), F.lit(0))
    entries = F.array(
        *[F.struct(F.lit(c).alias("category"), F.col(m).alias("n")) for c, m in rules.CATEGORY_METRICS.items()],
        F.struct(F.lit("others").alias("category"), others.alias("n")),
    )
    return sums.select("tot_bugs", F.inline(entries)).select(
        "category", F.col("n").cast("long").alias("n"), pct("n", "tot_bugs").alias("pct")
    )
def share_label(share: str = "pct"):
    """A percentage as a report shows it: at most two decimals, true halves to the even digit, then ``%``."""
    return F.expr(f"format_number({share}, '#.##') || '%'")


def report_labels(latest: DataFrame) -> DataFrame:
    """The report's ten percentages, each by name with its exact value and its label."""
    named = {"security": "Security", "memory": "Memory", "io": "I/O", "network": "Network", "others": "Others"}
    name = F.element_at(F.create_map(*(F.lit(x) for pair in named.items() for x in pair)), F.col("category"))
    status, resolution = status_shares(latest), resolution_shares(latest)
    parts = [
        status.select(F.lit("Open").alias("share"), F.col("open_pct").alias("pct")),
        status.select(F.lit("Closed"), "closed_pct"),
        resolution.select(F.lit("Fixed"), "fixed_pct"),
        resolution.select(F.lit("Invalid"), "invalid_pct"),
        category_shares(latest).select(name, "pct"),
        lexicon_user_share(latest).select(F.lit("Italian's users"), "pct"),
    ]
    return reduce(DataFrame.union, parts).withColumn("label", share_label())


def lexicon_user_share(latest: DataFrame) -> DataFrame:
    """Summed lexicon-matched assignees over the distinct assignees of all
    datasets; a person matched in several datasets counts once per dataset."""
    relevant = latest.filter(F.col("metric").isin("italian_users", "bugs_per_user"))
    return relevant.agg(
        F.coalesce(F.sum(F.when(F.col("metric") == "italian_users", F.col("n"))), F.lit(0)).cast("long").alias("matched"),
        F.count_distinct(F.when(F.col("metric") == "bugs_per_user", F.col("key"))).alias("assignees"),
    ).select("matched", "assignees", pct("matched", "assignees").alias("pct"))


def ranked_by_count(histograms: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every merged key ranked within its metric by count, ties by key.

    A merged user or function histogram can hold millions of keys, so the
    ranking is distributed over range-partitioned slices instead of one
    window per metric."""
    partitions = partitions or int(histograms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = distributed_rank(histograms, "metric", [F.desc("n"), F.asc("key")], partitions)
    return ranked.select("metric", "rank", "key", "n")


def series_by_key(histograms: DataFrame) -> DataFrame:
    """The merged year and hour series in ascending key order."""
    series = histograms.filter(F.col("metric").isin("bugs_per_year", "bugs_per_hour"))
    return rank_all(series, ["metric"], [F.asc("key")], "position").select("metric", "position", "key", "n")


TOP_LISTS = ("bugs_languages", "bugs_per_function", "bugs_per_program", "bugs_per_component", "bugs_per_user")


def top_k(histograms: DataFrame, k: int = rules.REPORT_TOP_K, metrics=TOP_LISTS) -> DataFrame:
    """The first ``k`` keys of each listed histogram by count, ties by key."""
    lists = histograms.filter(F.col("metric").isin(list(metrics)))
    return top_per_group(lists, ["metric"], [F.desc("n"), F.asc("key")], k).select("metric", "rank", "key", "n")


def top_cross_dataset_assignees(latest: DataFrame, k: int = rules.REPORT_TOP_K) -> DataFrame:
    """Assignees in more than one dataset, the ``k`` spanning most datasets."""
    spread = assignee_dataset_count(latest).filter(F.col("datasets") > 1)
    return top_per_group(spread, [], [F.desc("datasets"), F.asc("assignee")], k).select("rank", "assignee", "datasets")


def run_of_rows(store: DataFrame) -> DataFrame:
    """Store rows with ``run_started``: the latest start of a profiling run
    (a ``tot_bugs`` write time) at or before the row's ``written_at``; NULL for
    rows written before any run started.

    The as-of match works on distinct (dataset, written_at) values, which are
    few per dataset, and joins back on equality, so no dataset's rows are
    sorted together."""
    times = store.select("dataset", "written_at").distinct()
    starts = (
        store.filter(F.col("qualifier") == "tot_bugs")
        .select("dataset", F.col("written_at")).distinct()
        .withColumn("start", F.col("written_at"))
    )
    marked = times.join(starts, ["dataset", "written_at"], "left")
    w = Window.partitionBy("dataset").orderBy("written_at").rowsBetween(Window.unboundedPreceding, 0)
    as_of = marked.withColumn("run_started", F.max("start").over(w)).drop("start")
    return store.join(as_of, ["dataset", "written_at"])


def run_summaries(store: DataFrame, metrics=rules.ALL_METRICS) -> DataFrame:
    """One row per (dataset, run): metrics covered and the last write time."""
    return (
        run_of_rows(store)
        .filter(F.col("run_started").isNotNull())
        .groupBy("dataset", "run_started")
        .agg(
            F.count_distinct(F.when(F.col("qualifier").isin(list(metrics)), F.col("qualifier"))).alias("covered"),
            F.max("written_at").alias("last_written"),
        )
    )


def incomplete_runs(store: DataFrame, metrics=rules.ALL_METRICS) -> DataFrame:
    """Datasets whose latest run wrote fewer than all metrics, with how many
    are missing; datasets that never started a run show all as missing."""
    total = len(metrics)
    latest_run = (
        run_summaries(store, metrics)
        .withColumn("r", F.row_number().over(Window.partitionBy("dataset").orderBy(F.desc("run_started"))))
        .filter("r = 1")
    )
    datasets = store.select("dataset").distinct()
    return (
        datasets.join(latest_run, "dataset", "left")
        .select(
            "dataset",
            "run_started",
            (F.lit(total) - F.coalesce(F.col("covered"), F.lit(0))).cast("int").alias("missing"),
            "last_written",
        )
        .filter(F.col("missing") > 0)
    )


def consistent_view(store: DataFrame, metrics=rules.ALL_METRICS) -> DataFrame:
    """Each dataset's rows from its latest complete run only."""
    complete = (
        run_summaries(store, metrics)
        .filter(F.col("covered") == len(metrics))
        .groupBy("dataset")
        .agg(F.max("run_started").alias("run_started"))
    )
    return run_of_rows(store).join(complete, ["dataset", "run_started"], "left_semi").select(
        "dataset", F.col("qualifier").alias("metric"), "key", "n", "run_started"
    )


def profile_changes(store: DataFrame) -> DataFrame:
    """What the latest version of each metric cell changed against the one before it.

    A version is all rows of a cell with one write time. One row per key whose
    count differs, a missing key counting 0; cells written once are left out.
    """
    cell = ["dataset", "family", "qualifier"]
    newest = Window.partitionBy(*cell).orderBy(F.desc("written_at"))
    versions = store.select(*cell, "written_at").distinct().withColumn("age", F.row_number().over(newest)).where("age <= 2")
    compared = versions.join(versions.where("age = 2").select(*cell), cell, "left_semi")
    counts = store.join(compared, [*cell, "written_at"]).groupBy(*cell, "key").agg(
        *[F.coalesce(F.max(F.when(F.col("age") == age, F.col("n"))), F.lit(0)).alias(name) for age, name in ((2, "before"), (1, "after"))]
    )
    changed = counts.where("before <> after").withColumn("change", F.col("after") - F.col("before"))
    return changed.withColumnRenamed("qualifier", "metric")


def audit_metrics(latest: DataFrame) -> DataFrame:
    """Stored metrics that contradict others of their dataset, with the value or limit expected.

    A metric's value is the sum of its counts, 0 if it is missing. Every bug has one year, hour,
    product, component and assignee, so those histograms must add up to all bugs; subsets must
    not exceed the set they come from. Datasets whose metrics agree give no row.
    """
    # Only the number of user keys matters, so other histograms are summed whole.
    user = F.when(F.col("metric") == "bugs_per_user", F.struct("key"))
    sums = latest.groupBy("dataset", "metric", user.alias("user")).agg(F.sum("n").alias("n"))
    value = {m: F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("n"))), F.lit(0)).cast("long") for m in rules.ALL_METRICS}
    sums = sums.groupBy("dataset").agg(*[v.alias(m) for m, v in value.items()], F.count("user").alias("users"))

    total = F.col("tot_bugs")
    equal = {m: total for m in ("bugs_per_year", "bugs_per_hour", "bugs_per_program", "bugs_per_component", "bugs_per_user")}
    equal["bugs_invalid"] = F.col("bugs_closed") - F.col("bugs_fixed")
    limit = {m: total for m in ("bugs_fixed", *rules.CATEGORY_METRICS.values(), "bugs_languages")}
    limit |= {"bugs_open": total - F.col("bugs_closed"), "italian_users": F.col("users")}
    broken = [(m, e, F.col(m) != e) for m, e in equal.items()] + [(m, e, F.col(m) > e) for m, e in limit.items()]
    checks = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), e.alias("expected"), b.alias("broken")) for m, e, b in broken])
    return sums.select("dataset", F.inline(checks)).where("broken").drop("broken")
