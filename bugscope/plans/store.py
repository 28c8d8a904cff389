"""Queries over the metric store: latest versions, runs and merged results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.functions import dataset_name
from bugscope.operators import store
from bugscope.operators.rows import with_dataset
from bugscope.plans.language import trained_model
from bugscope.plans.profile import STORE_SCHEMA, dataset_profile, read_store, write_profile
from bugscope.session import fresh_dir
from bugscope.sources.tables import read_bug_rows, read_name_lexicon, read_stored_metrics
from bugscope.sources.writers import stage, write_by_dataset


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return store.metrics_latest(read_stored_metrics(spark, folder))


def metrics_store_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder)


def dataset_count(spark: SparkSession, folder: str) -> DataFrame:
    return store.dataset_count(read_stored_metrics(spark, folder))


def global_totals(spark: SparkSession, folder: str) -> DataFrame:
    return store.global_totals(_latest(spark, folder))


def global_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return store.global_histograms(_latest(spark, folder))


def assignee_dataset_count(spark: SparkSession, folder: str) -> DataFrame:
    return store.assignee_dataset_count(_latest(spark, folder))


def global_assignee_count(spark: SparkSession, folder: str) -> DataFrame:
    return store.global_assignee_count(_latest(spark, folder))


def status_shares(spark: SparkSession, folder: str) -> DataFrame:
    return store.status_shares(_latest(spark, folder))


def resolution_shares(spark: SparkSession, folder: str) -> DataFrame:
    return store.resolution_shares(_latest(spark, folder))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return store.category_shares(_latest(spark, folder))


def lexicon_user_share(spark: SparkSession, folder: str) -> DataFrame:
    return store.lexicon_user_share(_latest(spark, folder))


def ranked_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return store.ranked_by_count(store.global_histograms(_latest(spark, folder)))


def series_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return store.series_by_key(store.global_histograms(_latest(spark, folder)))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    return store.top_k(store.global_histograms(_latest(spark, folder)))


def top_cross_dataset_assignees(spark: SparkSession, folder: str) -> DataFrame:
    return store.top_cross_dataset_assignees(_latest(spark, folder))


def rerun_incomplete(spark: SparkSession, store_path: str, incomplete: DataFrame, bug_rows: DataFrame,
                     lexicon: DataFrame, model) -> DataFrame:
    """Profile again the datasets listed in ``incomplete`` from their bug rows
    and replace them in the store at ``store_path``.

    The store may name a dataset with its file suffix; it is matched without and
    written back under its stored name. Returns the listed datasets that have no
    bug rows and so stay as they are."""
    listed = incomplete.select(F.col("dataset").alias("stored"), dataset_name("dataset").alias("dataset")).distinct()
    rows = with_dataset(bug_rows).join(listed, "dataset", "left_semi")
    profile = dataset_profile(rows.drop("dataset"), lexicon, model)
    write_profile(profile.join(listed, "dataset").drop("dataset").withColumnRenamed("stored", "dataset"), store_path)
    return listed.join(rows.select("dataset").distinct(), "dataset", "left_anti").select(F.col("stored").alias("dataset"))


def store_incomplete_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose latest run stopped early. The list is written once in the
    shared folder, then fed to a rerun of the profiling job over a store made
    from the stored metrics; the written list is returned."""
    work = fresh_dir(spark, "incomplete-runs")
    raw = read_stored_metrics(spark, folder)
    listed = stage(spark, store.incomplete_runs(raw), f"{work}/list")
    store_path = f"{work}/store"
    write_by_dataset(raw.select(*[f.name for f in STORE_SCHEMA.fields]), store_path)
    rerun_incomplete(spark, store_path, listed, read_bug_rows(spark, folder), read_name_lexicon(spark, folder),
                     trained_model(spark, folder))
    return listed


def store_consistent_view(spark: SparkSession, folder: str) -> DataFrame:
    return store.consistent_view(read_stored_metrics(spark, folder))


def other_category(spark: SparkSession, folder: str) -> DataFrame:
    """Bugs in none of the four keyword categories as counted by the report:
    total minus the four category counts, possibly negative."""
    return store.category_shares(_latest(spark, folder)).filter(F.col("category") == "others").select("n", "pct")


def metrics_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the metric store, read in place with its explicit schema."""
    return read_stored_metrics(spark, folder)


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that differ between the last two versions of each stored metric."""
    return store.profile_changes(read_stored_metrics(spark, folder))


def report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The report's ten percentages as text, as a published report shows them."""
    return store.report_labels(_latest(spark, folder))


def audit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored metrics that don't add up within their dataset."""
    return store.audit_metrics(_latest(spark, folder))
