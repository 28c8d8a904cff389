"""Per-dataset counts and histograms over profiled bug rows.

Each function takes the output of :func:`bugscope.operators.rows.profiled_rows`
and aggregates by ``dataset``. Aggregations run partially on the map side,
so a hot dataset, component or assignee is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugscope import rules
from bugscope.functions import (
    category_flag,
    hour_key,
    is_closed,
    is_fixed,
    is_open,
    summary_text,
    year_key,
)


def status_counts(rows: DataFrame) -> DataFrame:
    """total, open, closed, fixed and invalid (closed minus fixed) per dataset."""
    return (
        rows.groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(is_open()).alias("open"),
            F.count_if(is_closed()).alias("closed"),
            F.count_if(is_fixed()).alias("fixed"),
        )
        .withColumn("invalid", F.col("closed") - F.col("fixed"))
    )


def with_text(rows: DataFrame, keep: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """``keep`` columns plus ``text``, the lower-cased summary, computed once
    so that the many keyword tests reuse it instead of lower-casing again."""
    return rows.select(*keep, summary_text("summary").alias("text"))


def category_counts(rows: DataFrame, categories: dict | None = None) -> DataFrame:
    """Rows per keyword category and dataset; a row may be in several."""
    categories = categories or rules.CATEGORY_KEYWORDS
    text = F.col("text")
    return with_text(rows).groupBy("dataset").agg(
        *[F.count_if(category_flag(text, kws)).alias(name) for name, kws in categories.items()]
    )


def histogram(rows: DataFrame, key: Column) -> DataFrame:
    """``(dataset, key, n)``: rows per dataset and key."""
    return rows.groupBy("dataset", key.alias("key")).agg(F.count(F.lit(1)).alias("n"))


def count_by_year(rows: DataFrame) -> DataFrame:
    return histogram(rows, year_key("changed"))


def count_by_hour(rows: DataFrame) -> DataFrame:
    return histogram(rows, hour_key("changed"))


def count_by_product(rows: DataFrame) -> DataFrame:
    """Lower-cased product, untrimmed; NULL counts under the empty string."""
    return histogram(rows, F.coalesce(F.lower("product"), F.lit("")))


def count_by_component(rows: DataFrame) -> DataFrame:
    """Lower-cased component; NULL and empty both count under the empty string."""
    return histogram(rows, F.coalesce(F.lower("component"), F.lit("")))


def count_by_assignee(rows: DataFrame) -> DataFrame:
    """Assignee exactly as written; NULL counts under the empty string."""
    return histogram(rows, F.coalesce(F.col("assignee"), F.lit("")))


def keyword_hits(rows: DataFrame, categories: dict | None = None) -> DataFrame:
    """Rows containing each keyword, per dataset; every keyword appears, zero
    included. One scan computes all keywords, then a stack turns them to rows."""
    categories = categories or rules.CATEGORY_KEYWORDS
    text = F.col("text")
    pairs = [(cat, kw) for cat, kws in categories.items() for kw in kws]
    agg = with_text(rows).groupBy("dataset").agg(
        *[F.count_if(F.coalesce(text.contains(kw), F.lit(False))).alias(f"k{i}") for i, (_, kw) in enumerate(pairs)]
    )
    entries = F.array(*[
        F.struct(F.lit(cat).alias("category"), F.lit(kw).alias("keyword"), F.col(f"k{i}").alias("n"))
        for i, (cat, kw) in enumerate(pairs)
    ])
    return agg.select("dataset", F.inline(entries))


def category_overlap(rows: DataFrame, categories: dict | None = None) -> DataFrame:
    """Rows per dataset by how many categories they fall in (0 to 4)."""
    categories = categories or rules.CATEGORY_KEYWORDS
    text = F.col("text")
    hits = None
    for kws in categories.values():
        c = category_flag(text, kws).cast("int")
        hits = c if hits is None else hits + c
    return with_text(rows).groupBy("dataset", hits.alias("categories")).agg(F.count(F.lit(1)).alias("n"))


def yearly_category_trend(rows: DataFrame, categories: dict | None = None) -> DataFrame:
    """Rows per dataset, calendar year and category, for categories with rows."""
    categories = categories or rules.CATEGORY_KEYWORDS
    text = F.col("text")
    agg = with_text(rows, ("dataset", "changed")).groupBy("dataset", F.year("changed").alias("year")).agg(
        *[F.count_if(category_flag(text, kws)).alias(name) for name, kws in categories.items()]
    )
    entries = F.array(*[F.struct(F.lit(name).alias("category"), F.col(name).alias("n")) for name in categories])
    return agg.select("dataset", "year", F.inline(entries)).filter(F.col("n") > 0)


def resolution_status_matrix(rows: DataFrame) -> DataFrame:
    """Rows per exact (status, resolution) pair; NULL is a value of its own."""
    return rows.groupBy("dataset", "status", "resolution").agg(F.count(F.lit(1)).alias("n"))


def component_hotspots(rows: DataFrame) -> DataFrame:
    """Rows per dataset, product and component, with the component's share of
    its product. The product total is a window sum over the already
    aggregated components, so the rows are scanned once."""
    product = F.coalesce(F.lower("product"), F.lit("")).alias("product")
    component = F.coalesce(F.lower("component"), F.lit("")).alias("component")
    per_component = rows.groupBy("dataset", product, component).agg(F.count(F.lit(1)).alias("n"))
    product_total = F.sum("n").over(Window.partitionBy("dataset", "product"))
    return per_component.withColumn("pct", F.col("n") * 100.0 / product_total)
