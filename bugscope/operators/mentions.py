"""Function-like names mentioned in bug summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope import rules
from bugscope.functions import function_mentions as mentions_of
from bugscope.functions import summary_text
from bugscope.operators.ranking import top_per_group


def function_mentions(rows: DataFrame, keep: tuple[str, ...] = ("dataset", "bug_id")) -> DataFrame:
    """One row per mention, in each summary's order: ``keep`` columns plus
    ``function``. Two mentions of a name in one summary give two rows."""
    return rows.select(*keep, F.explode(mentions_of(summary_text("summary"))).alias("function"))


def count_by_function(rows: DataFrame) -> DataFrame:
    """Mentions per dataset and function name (``key``)."""
    return (
        function_mentions(rows, ("dataset",))
        .groupBy("dataset", F.col("function").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_functions_per_product(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most mentioned names per dataset and lower-cased product."""
    product = F.coalesce(F.lower("product"), F.lit("")).alias("product")
    counted = (
        rows.select("dataset", product, F.explode(mentions_of(summary_text("summary"))).alias("function"))
        .groupBy("dataset", "product", "function")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_per_group(counted, ["dataset", "product"], [F.desc("n"), F.asc("function")], k).select(
        "dataset", "product", "rank", "function", "n"
    )


def approx_top_functions(rows: DataFrame, k: int = rules.REPORT_TOP_K, tracked: int = 10_000) -> DataFrame:
    """Estimated ``k`` most mentioned names per dataset, in bounded memory.

    Each dataset keeps one frequent-items sketch of ``tracked`` counters, merged
    across partitions, whatever the number of distinct names. The estimate of
    any count is off by at most a small share of the dataset's mentions.
    """
    sketch = (
        function_mentions(rows, ("dataset",))
        .groupBy("dataset")
        .agg(F.call_function("approx_top_k", F.col("function"), F.lit(k), F.lit(tracked)).alias("top"))
    )
    return sketch.select(
        "dataset", F.posexplode("top").alias("pos", "item")
    ).select(
        "dataset",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("function"),
        F.col("item.count").cast("long").alias("n"),
    )
