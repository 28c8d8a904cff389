"""Exact search for the highest inner products by MaxScore.

Components of a vector are the terms of a document, and the index holds one
posting column per term in each shard. Bounds on what every term can add split a
query's terms: the essential ones are traversed for all rows of a block, the
others are probed only for rows whose score so far can still reach the k-th best.
Results of the shards are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a shard, queries of a block, and rows whose postings are traversed together.
SHARD_ROWS, BLOCK_QUERIES, POSTING_ROWS = 25_000, 5_000, 5_000
#: Terms probed together before rows that fell behind are dropped.
PROBED_TERMS = 8


def is_finite_vector(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def shard_top_k(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its k best rows, ties to the smaller id; rows of its own id are left out."""
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(rows[order].T)
    low, high = postings.min(axis=1), postings.max(axis=1)
    found = []
    for query, own_id in zip(queries, own):
        bounds = np.maximum(query * low, query * high)
        terms = np.argsort(-(bounds - np.minimum(query * low, query * high)), kind="stable")
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # most that terms from a place on can add
        best_ids, best_scores = ids[:0], np.empty(0, dtype=np.int64)
        for start in range(0, len(ids), POSTING_ROWS):
            block = postings[:, start : start + POSTING_ROWS]
            block_ids = ids[start : start + POSTING_ROWS]
            least = best_scores[-1] + 1 if len(best_scores) == k else None  # later ids lose ties
            # Essential: without these terms no row reaches the k-th score.
            split = len(terms) if least is None else max(1, int(np.searchsorted(-rest, -least, side="right")))
            score = query[terms[:split]] @ block[terms[:split]]
            live = np.flatnonzero(block_ids != own_id)
            while least is not None and split < len(terms):
                live = live[score[live] + rest[split] >= least]
                if not live.size:
                    break
                more = terms[split : split + PROBED_TERMS]
                score[live] += query[more] @ block[np.ix_(more, live)]
                split += len(more)
            if least is not None:
                live = live[score[live] >= least]
            best_ids, best_scores = np.append(best_ids, block_ids[live]), np.append(best_scores, score[live])
            top = np.lexsort((best_ids, -best_scores))[:k]
            best_ids, best_scores = best_ids[top], best_scores[top]
        found.append((best_ids, best_scores))
    return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of long; shorter ones end in zeros."""
    vectors = column.combine_chunks()
    out = np.zeros((len(vectors), width), dtype=np.int64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def top_inner_products(queries: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The k items of highest inner product for every query.

    Both sides have ``id`` long and ``terms`` array<long> without null elements; rows
    where either is null take no part. Returns
    query_id, rank (from 1), vec_id and score; fewer rows where there are fewer
    items. Equal scores go to the smaller id. A row is no candidate for a query
    of its own id; rows that repeat id and terms count once. Missing components
    count as zero. No query or no item gives an empty result. Every block of
    queries meets every shard of the items in a task of its own.
    """
    whole = lambda df: df.select("id", "terms").where("id is not null and terms is not null").distinct()
    queries, items = whole(queries), whole(items)
    n_items, width = items.agg(F.count("*"), F.coalesce(F.max(F.size("terms")), F.lit(0))).first()
    n_queries, query_width = queries.agg(F.count("*"), F.coalesce(F.max(F.size("terms")), F.lit(0))).first()
    shards, blocks = -(-n_items // SHARD_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    width = max(width, query_width, 1)
    place = lambda n: F.pmod(F.xxhash64("id", "terms"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "terms", place(blocks).alias("block"), every(shards).alias("shard"))
    right = items.select("id", "terms", place(shards).alias("shard"), every(blocks).alias("block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        own = asked["id"].to_numpy()
        best = shard_top_k(_matrix(asked["terms"], width), own, _matrix(held["terms"], width), held["id"].to_numpy(), k) if len(held) else []
        sizes = [len(ids) for ids, _ in best]
        join = lambda parts: np.concatenate([np.empty(0, dtype=np.int64), *parts])
        return pa.table({"query_id": np.repeat(own[: len(sizes)], sizes), "vec_id": join(x for x, _ in best), "score": join(x for _, x in best)})

    cells = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
    found = cells.applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches in ``embeddings`` for every vector whose id is divisible by 50.

    Components become floor(256 x); null vectors and those with null or
    non-finite components take no part.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(is_finite_vector(F.col("embedding")) & F.col("vec_id").isNotNull())
    terms = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("terms"))
    return top_inner_products(terms.where(F.col("id") % 50 == 0), terms)
