"""Clusters of function names linked by being mentioned together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.functions import function_mentions, summary_text


def name_sets(rows: DataFrame) -> DataFrame:
    """Distinct sorted sets of names mentioned together in one summary.

    Summaries repeat the same few names, so the sets are far fewer than the
    rows; they are computed in one pass and checkpointed in the shared
    folder, and both the nodes and the edges are read from them."""
    names = F.array_sort(F.array_distinct(function_mentions(summary_text("summary"))))
    return rows.select(names.alias("names")).filter(F.size("names") >= 1).distinct().checkpoint()


def cooccurrence_edges(sets: DataFrame) -> DataFrame:
    """Undirected edges ``(a, b)`` linking the names mentioned in one summary.

    Instead of every pair of a summary, each name is linked to the smallest
    name of its summary: a star has the same connected components with one
    edge per name, so a summary with many names never produces a quadratic
    number of pairs."""
    star = sets.filter(F.size("names") >= 2).select(
        F.col("names")[0].alias("hub"), F.explode("names").alias("name")
    ).filter(F.col("hub") != F.col("name"))
    return star.select(F.col("hub").alias("a"), F.col("name").alias("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Iterative minimum-label propagation: each round every node takes the
    smallest label among itself and its neighbours, then jumps to its label's
    label, which roughly halves long chains. Each round is a pair of joins and
    aggregates on the node key; lineage is cut with ``checkpoint()`` in the
    shared checkpoint folder. The loop runs until no label changes, with no
    cap on rounds: a label only ever decreases, so it ends. Only the number
    of changed labels reaches the driver.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        offers = both.join(labels, both.b == labels.node).select(
            F.col("a").alias("node"), F.col("label").alias("offer"), F.lit(None).cast("string").alias("old")
        )
        mine = labels.select("node", F.col("label").alias("offer"), F.col("label").alias("old"))
        best = mine.unionByName(offers).groupBy("node").agg(F.min("offer").alias("label"), F.max("old").alias("old"))
        parents = labels.select(F.col("node").alias("p"), F.col("label").alias("pl"))
        jumped = best.join(parents, best.label == parents.p, "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label"), "old"
        ).checkpoint()
        changed = jumped.filter(F.col("label") != F.col("old")).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    return labels


def function_clusters(rows: DataFrame) -> DataFrame:
    """One row per function name: its cluster (the smallest name of its
    connected component) and the component's size."""
    sets = name_sets(rows)
    nodes = sets.select(F.explode("names").alias("node")).distinct()
    labels = connected_components(nodes, cooccurrence_edges(sets))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("function"), F.col("label").alias("cluster"), "size")
