"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: computed once, and safe from lost executors."""
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has columns a and b; direction, repeats and links of an id to
    itself don't matter. Returns id and component for ids that link to another.
    Each step points all neighbours of an id at the smallest of them, first the
    larger ones, then the smaller ones, until every group is a star around its
    smallest id. That takes about log n steps, also for long chains, and a group's
    links never meet in one task: minima are pre-aggregated and joined back.
    """
    stars = stored(_descending(links.select("a", "b")), "stars")
    state = _fingerprint(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(_descending(smaller.union(lowest.select("a", F.col("low").alias("b")))), "stars")
        before, state = state, _fingerprint(stars)
        if state == before:
            return stars.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.col("b").alias("component"))


def _descending(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.pmod(mixed, F.lit(1 << 30)))).first())
