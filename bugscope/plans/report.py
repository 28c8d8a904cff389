"""The global report: every merged result of the store in one table.

Rows are ``(section, rank, key, n, pct)``. Sections: ``totals`` (datasets,
assignees and the ten summed scalars), ``status``, ``resolution``,
``category``, ``lexicon``, the ``year`` and ``hour`` series, the five top
lists and ``cross_dataset_assignees``. The report can be written as Parquet,
JSON or CSV; a rerun replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.operators import store
from bugscope.session import fresh_dir
from bugscope.sources.tables import read_stored_metrics
from bugscope.sources.writers import stage

TOP_SECTIONS = {
    "bugs_languages": "top_languages",
    "bugs_per_function": "top_functions",
    "bugs_per_program": "top_products",
    "bugs_per_component": "top_components",
    "bugs_per_user": "top_assignees",
}


def _rows(df: DataFrame, section, rank, key, n, pct) -> DataFrame:
    return df.select(
        F.lit(section).alias("section") if isinstance(section, str) else section.alias("section"),
        rank.cast("int").alias("rank"),
        key.cast("string").alias("key"),
        n.cast("long").alias("n"),
        pct.cast("double").alias("pct"),
    )


def build_report(raw_store: DataFrame) -> DataFrame:
    """All report sections from the store alone."""
    spark = raw_store.sparkSession
    latest = stage(spark, store.metrics_latest(raw_store), fresh_dir(spark, "latest-metrics"))
    merged = store.global_histograms(latest)
    none = F.lit(None)
    parts = [
        _rows(store.dataset_count(raw_store), "totals", none, F.lit("datasets"), F.col("n"), none),
        _rows(store.global_assignee_count(latest), "totals", none, F.lit("assignees"), F.col("n"), none),
        _rows(store.global_totals(latest), "totals", none, F.col("metric"), F.col("n"), none),
    ]
    s = store.status_shares(latest)
    parts += [
        _rows(s, "status", none, F.lit("open"), F.col("open"), F.col("open_pct")),
        _rows(s, "status", none, F.lit("closed"), F.col("closed"), F.col("closed_pct")),
    ]
    r = store.resolution_shares(latest)
    parts += [
        _rows(r, "resolution", none, F.lit("fixed"), F.col("fixed"), F.col("fixed_pct")),
        _rows(r, "resolution", none, F.lit("invalid"), F.col("invalid"), F.col("invalid_pct")),
    ]
    parts.append(_rows(store.category_shares(latest), "category", none, F.col("category"), F.col("n"), F.col("pct")))
    parts.append(_rows(store.lexicon_user_share(latest), "lexicon", none, F.lit("matched"), F.col("matched"), F.col("pct")))
    series = store.series_by_key(merged)
    section = F.when(F.col("metric") == "bugs_per_year", "year").otherwise("hour")
    parts.append(_rows(series, section, F.col("position"), F.col("key"), F.col("n"), none))
    top = store.top_k(merged)
    top_section = None
    for metric, name in TOP_SECTIONS.items():
        top_section = F.when(F.col("metric") == metric, name) if top_section is None else top_section.when(F.col("metric") == metric, name)
    parts.append(_rows(top, top_section, F.col("rank"), F.col("key"), F.col("n"), none))
    cross = store.top_cross_dataset_assignees(latest)
    parts.append(_rows(cross, "cross_dataset_assignees", F.col("rank"), F.col("assignee"), F.col("datasets"), none))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


CSV_SCHEMA = "section string, rank int, key string, n long, pct double, pct_label string"


def with_labels(report: DataFrame) -> DataFrame:
    """Add ``pct_label``: the share with at most two decimals, for display."""
    return report.withColumn("pct_label", store.share_label())


#: Written and read alike, so that keys with outer blanks, empty keys and keys with line breaks come back as they were.
CSV_OPTIONS = {
    "header": "true", "escape": '"', "nullValue": r"\N", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def publish_report(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the report, replacing the previous one; errors propagate."""
    options = CSV_OPTIONS if fmt == "csv" else {}
    report.coalesce(1).write.mode("overwrite").format(fmt).options(**options).save(path)


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """A report published as CSV, with display labels."""
    return spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(path)


def global_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report from the stored metrics, publish it and read it back."""
    path = f"{fresh_dir(spark, 'report')}/report"
    publish_report(build_report(read_stored_metrics(spark, folder)), path)
    return spark.read.parquet(path)


def report_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report as CSV with display labels and read the published file back."""
    path = f"{fresh_dir(spark, 'report-csv')}/report"
    publish_report(with_labels(build_report(read_stored_metrics(spark, folder))), path, "csv")
    return read_csv_report(spark, path)
