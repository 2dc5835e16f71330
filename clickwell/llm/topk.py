"""Exact top-k search by inner product over an impact-ordered index.

Vectors are cut into shards. A shard's index has, for each dimension, posting
segments of vectors that share an impact: the power of two that the segment
adds to the component, counted from the dimension's smallest value (or down
from the largest, for queries with a negative weight). Segments are processed
by descending impact for a block of queries at once. After each step the
scores are known up to what the remaining segments could still add, and once
few vectors can be among the best, those are scored exactly. A vector is set
aside only when it can no longer be among the best, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.llm.tables import read_table

SHARD_ROWS = 8192
QUERY_ROWS = 1024
FEW = 64
RESCORE_PAIRS = 200_000


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component as a whole number, floor(scale * x); null if a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, whole)


def _number_type(bound: int) -> type:
    """The fastest type in which whole numbers up to ``bound`` are exact."""
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def best_in_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best vectors of the shard.

    Ties go to the smaller id. A vector is no candidate for the query of its own id.
    """
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    span = int((high - low).max(initial=0))
    weights = np.abs(queries)
    number = _number_type(int(weights.sum(axis=1).max(initial=0)) * max(span, 1) * 2)
    for_positive = np.where(queries > 0, weights, 0).astype(number)
    for_negative = np.where(queries < 0, weights, 0).astype(number)
    above, below = (vectors - low).T, (high - vectors).T
    most = weights.sum(axis=1)
    n = len(queries)
    own = query_ids[:, None] == ids[None, :]
    # With k + 1 best, the query's own vector may be one of them.
    rank = min(k + 1, len(ids))
    scores = np.zeros((n, len(ids)), number)
    possible = np.ones((n, len(ids)), bool)
    active = np.arange(n)
    for bit in range(span.bit_length() - 1, -1, -1):
        segments = (above >> bit & 1).astype(number), (below >> bit & 1).astype(number)
        gained = for_positive[active] @ segments[0] + for_negative[active] @ segments[1]
        scores[active] += gained * number(1 << bit)
        still = most[active] * ((1 << bit) - 1)
        known = scores[active]
        kth = np.partition(known, -rank, axis=1)[:, -rank]
        possible[active] = known + still[:, None].astype(number) >= kth[:, None]
        active = active[possible[active].sum(axis=1) > rank + FEW]
        if not len(active):
            break
    at_query, at_vector = np.nonzero(possible & ~own)
    exact = np.concatenate(
        [
            np.einsum("ij,ij->i", queries[at_query[i : i + RESCORE_PAIRS]], vectors[at_vector[i : i + RESCORE_PAIRS]])
            for i in range(0, len(at_query), RESCORE_PAIRS)
        ]
        or [np.zeros(0, np.int64)]
    )
    order = np.lexsort((ids[at_vector], -exact, at_query))
    at_query, at_vector, exact = at_query[order], at_vector[order], exact[order]
    place = np.arange(len(order)) - np.searchsorted(at_query, at_query)
    best = place < k
    return query_ids[at_query[best]], ids[at_vector[best]], exact[best]


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """The vectors in blocks of about ``rows`` each, one block per row, numbered in the column ``name``."""
    count = max(1, -(-vectors.count() // rows))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    return vectors.groupBy(number.alias(name)).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias(f"{name}_rows")
    )


def _unpacked(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; shorter vectors are filled up with zeros."""
    ids = np.array([r["vec_id"] for r in rows], np.int64)
    vectors = np.zeros((len(rows), width), np.int64)
    for i, r in enumerate(rows):
        vectors[i, : len(r["vector"])] = r["vector"]
    return ids, vectors


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query its ``k`` vectors with the highest inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows
    with a null in either take no part. Queries are the rows for which
    ``is_query`` holds; a query is compared with all rows but those of its own
    id. Ties go to the smaller id. Queries meet the shards in blocks, so no task holds
    more than a block of each. Vectors of different lengths are compared as if
    the shorter one ended in zeros. Rows that repeat an id count once if they are
    equal.
    """
    whole = vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL").distinct()
    shards = _blocks(whole, SHARD_ROWS, "shard")
    queries = _blocks(whole.where(is_query), QUERY_ROWS, "block")
    blocks = max(1, -(-whole.where(is_query).count() // QUERY_ROWS))
    pairs = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(queries, "block")

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        block, shard = pair["block_rows"][0], pair["shard_rows"][0]
        width = max(len(r["vector"]) for rows in (shard, block) for r in rows)
        found = best_in_shard(*_unpacked(block, width), *_unpacked(shard, width), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.groupBy("shard", "block")
        .applyInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five ``embeddings`` with the highest inner product for every fiftieth of them."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", quantised(F.col("embedding")).alias("vector")
    )
    return top_k(vectors, F.col("vec_id") % 50 == 0)
