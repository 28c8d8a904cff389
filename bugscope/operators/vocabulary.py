"""Summary vocabulary per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.functions import summary_words


def product_words(rows: DataFrame) -> DataFrame:
    """Distinct (dataset, product, word) rows, product as written. The long
    form keeps a large vocabulary spread over many rows."""
    return (
        rows.select("dataset", "product", F.explode(summary_words("summary")).alias("word"))
        .distinct()
    )


def product_vocabulary(rows: DataFrame) -> DataFrame:
    """Per dataset and product (as written, NULL its own product), the sorted
    set of summary words; empty when no summary has one.

    Words are made distinct first, a hash aggregate that pre-aggregates on the
    map side and spills, and only then gathered, so a product with a huge
    vocabulary never builds partial sets in memory and each list holds only
    distinct words. Products without any word keep one NULL placeholder row,
    which ``collect_list`` skips, so they still appear with an empty list."""
    words = (
        rows.select("dataset", "product", F.explode_outer(summary_words("summary")).alias("word"))
        .distinct()
    )
    return words.groupBy("dataset", "product").agg(F.sort_array(F.collect_list("word")).alias("words"))


def related_products(rows: DataFrame) -> DataFrame:
    """Pairs of products of a dataset whose summaries share words, with the similarity of their vocabularies.

    Products are lower-cased, NULL counts as the empty name. ``similarity`` is the number of
    shared words over that of all words of either. Words that the same products use are
    counted together before pairs are made, so a word that all products use costs no
    more than the first of its kind.
    """
    named = rows.withColumn("product", F.lower(F.coalesce("product", F.lit(""))))
    words = product_words(named).groupBy("dataset", "word").agg(F.sort_array(F.collect_list("product")).alias("products"))
    alike = words.groupBy("dataset", "products").agg(F.count(F.lit(1)).alias("words"))
    sizes = alike.select("dataset", F.explode("products").alias("product"), "words").groupBy("dataset", "product").agg(F.sum("words").alias("size"))
    first = alike.select("dataset", "products", "words", F.posexplode("products").alias("at", "product_a"))
    later = F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b")
    shared = first.select("dataset", "product_a", later, "words").groupBy("dataset", "product_a", "product_b").agg(F.sum("words").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.withColumnsRenamed({"product": f"product_{side}", "size": f"size_{side}"}), ["dataset", f"product_{side}"])
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("dataset", "product_a", "product_b", "shared", similarity.alias("similarity"))
