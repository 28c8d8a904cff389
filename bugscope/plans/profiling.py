"""Per-dataset profile metrics of bug exports, one query each.

All of them count profiled rows: rows with a change time, repeats included,
labelled with the dataset named after their export file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope import functions as fx
from bugscope.operators import counts, downloads, mentions, people, vocabulary
from bugscope.operators.graph import function_clusters
from bugscope.operators.ranking import top_per_group
from bugscope.operators.rows import profiled_rows, with_dataset
from bugscope.session import shared_root
from bugscope.sources.tables import read_bug_rows, read_name_lexicon
from bugscope import rules


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiled_rows(read_bug_rows(spark, folder))


def dataset_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each export file with its dataset name and row count."""
    rows = with_dataset(read_bug_rows(spark, folder))
    return rows.groupBy("export_file", "dataset").agg(F.count(F.lit(1)).alias("rows"))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.status_counts(_rows(spark, folder)).select("dataset", "total", "open", "closed", "fixed", "invalid")


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.category_counts(_rows(spark, folder))


def count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_year(_rows(spark, folder))


def count_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_hour(_rows(spark, folder))


def count_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_product(_rows(spark, folder))


def count_by_component(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_component(_rows(spark, folder))


def count_by_assignee(spark: SparkSession, folder: str) -> DataFrame:
    return counts.count_by_assignee(_rows(spark, folder))


def function_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.function_mentions(_rows(spark, folder))


def count_by_function(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.count_by_function(_rows(spark, folder))


def top_functions_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_functions_per_product(_rows(spark, folder), 5)


def top_products_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    per_product = counts.count_by_product(_rows(spark, folder))
    return top_per_group(per_product, ["dataset"], [F.desc("n"), F.asc("key")], rules.REPORT_TOP_K).select(
        "dataset", "rank", F.col("key").alias("product"), "n"
    )


def lexicon_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return people.lexicon_tokens(read_name_lexicon(spark, folder))


def scan_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon as matching uses it: distinct lower-cased entries."""
    return people.lexicon_tokens(read_name_lexicon(spark, folder))


def lexicon_user_count(spark: SparkSession, folder: str) -> DataFrame:
    return people.lexicon_user_count(_rows(spark, folder), read_name_lexicon(spark, folder))


def lexicon_matched_assignees(spark: SparkSession, folder: str) -> DataFrame:
    return people.lexicon_matches(_rows(spark, folder), read_name_lexicon(spark, folder))


def distinct_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """The set of assignees of each dataset, NULL left out."""
    return _rows(spark, folder).filter(F.col("assignee").isNotNull()).select("dataset", "assignee").distinct()


def product_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.product_vocabulary(_rows(spark, folder))


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    return counts.keyword_hits(_rows(spark, folder))


def category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return counts.category_overlap(_rows(spark, folder))


def yearly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    return counts.yearly_category_trend(_rows(spark, folder))


def resolution_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return counts.resolution_status_matrix(_rows(spark, folder))


def component_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return counts.component_hotspots(_rows(spark, folder))


def approx_distinct_assignees(spark: SparkSession, folder: str) -> DataFrame:
    return people.approx_distinct_assignees(_rows(spark, folder))


def approx_top_functions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.approx_top_functions(_rows(spark, folder))


def approx_changed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of the change time per dataset, from a percentile sketch with
    a rank error of 1/10000."""
    probs = [0.25, 0.5, 0.75]
    q = _rows(spark, folder).groupBy("dataset").agg(
        F.percentile_approx("changed", probs, 10_000).alias("q")
    )
    entries = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("changed"))
    return q.select("dataset", F.inline(entries))


def function_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    """Function names clustered by co-mention over all datasets. The rounds
    checkpoint into the shared folder, which this makes sure is set."""
    shared_root(spark)
    return function_clusters(_rows(spark, folder))


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The profiled fields of each row: product and component lower-cased,
    assignee, status and resolution as written."""
    return _rows(spark, folder).select(
        "dataset", "bug_id", F.lower("product").alias("product"), F.lower("component").alias("component"),
        "assignee", "status", "resolution",
    )


def summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text the summary metrics read: lower-cased, untrimmed, rows with a
    NULL or empty summary left out."""
    return _rows(spark, folder).select("dataset", "bug_id", fx.summary_text("summary").alias("text")).filter(
        F.col("text").isNotNull()
    )


def status_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each row counts as open, closed and fixed."""
    return _rows(spark, folder).select(
        "dataset", "bug_id", fx.is_open().alias("is_open"), fx.is_closed().alias("is_closed"),
        fx.is_fixed().alias("is_fixed"),
    )


def keyword_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each row falls in each keyword category."""
    rows = _rows(spark, folder).select("dataset", "bug_id", fx.summary_text("summary").alias("text"))
    flags = fx.category_flags(F.col("text"))
    return rows.select("dataset", "bug_id", *[c.alias(name) for name, c in flags.items()])


def changed_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year and two-digit wall-clock hour of each row's last change."""
    return _rows(spark, folder).select("dataset", "bug_id", fx.year_key().alias("year"), fx.hour_key().alias("hour"))


def assignee_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (dataset, assignee, token): runs of a-z in each login."""
    logins = _rows(spark, folder).filter(F.col("assignee").isNotNull()).select("dataset", "assignee").distinct()
    return logins.select("dataset", "assignee", F.explode(fx.name_tokens("assignee")).alias("token"))


def summary_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each row's summary that the vocabulary keeps, in order."""
    return _rows(spark, folder).select("dataset", "bug_id", fx.summary_words("summary").alias("words")).filter(
        F.col("words").isNotNull()
    )


def _status(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return counts.status_counts(_rows(spark, folder)).select("dataset", F.col(column).alias("n"))


def _category(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return counts.category_counts(_rows(spark, folder)).select("dataset", F.col(column).alias("n"))


def total_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per dataset."""
    return _status(spark, folder, "total")


def fixed_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows resolved FIXED per dataset, whatever the status."""
    return _status(spark, folder, "fixed")


def open_count(spark: SparkSession, folder: str) -> DataFrame:
    return _status(spark, folder, "open")


def closed_count(spark: SparkSession, folder: str) -> DataFrame:
    return _status(spark, folder, "closed")


def invalid_count(spark: SparkSession, folder: str) -> DataFrame:
    """Closed minus fixed per dataset; may be negative."""
    return _status(spark, folder, "invalid")


def security_count(spark: SparkSession, folder: str) -> DataFrame:
    return _category(spark, folder, "security")


def memory_count(spark: SparkSession, folder: str) -> DataFrame:
    return _category(spark, folder, "memory")


def io_count(spark: SparkSession, folder: str) -> DataFrame:
    return _category(spark, folder, "io")


def network_count(spark: SparkSession, folder: str) -> DataFrame:
    return _category(spark, folder, "network")


def product_words(spark: SparkSession, folder: str) -> DataFrame:
    """The product vocabulary in long form: distinct (dataset, product, word)
    rows, so a large vocabulary stays spread over many rows."""
    return vocabulary.product_words(_rows(spark, folder))


def product_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per dataset, lower-cased product and year of last change, for
    charts of each product's activity over time."""
    product = F.coalesce(F.lower("product"), F.lit("")).alias("product")
    return _rows(spark, folder).groupBy("dataset", product, fx.year_key().alias("year")).agg(
        F.count(F.lit(1)).alias("n")
    )


def assignee_load_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact assignee and year of last change over all datasets, with
    the number of datasets involved, to follow how triage load moves."""
    per_dataset = (
        _rows(spark, folder).filter(F.col("assignee").isNotNull())
        .groupBy("assignee", fx.year_key().alias("year"), "dataset")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_dataset.groupBy("assignee", "year").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("datasets")
    )


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products of each dataset with the similarity of their vocabularies."""
    return vocabulary.related_products(_rows(spark, folder))


def plan_export_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of days in which to download each dataset again, 10,000 bugs at most in each."""
    return downloads.download_windows(_rows(spark, folder))
