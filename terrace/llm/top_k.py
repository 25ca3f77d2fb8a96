"""Exact top-k search by inner product, reading sorted lists from their ends.

For a block of vectors, each component is a list sorted by value. A query reads every list
from the end that raises its score most, some rows at a time and nothing out of order.
What it has read gives each vector a lower and an upper bound of its score. It stops when
few vectors can still reach its k-th best lower bound, and resolves the scores of those
alone. Blocks of queries meet blocks of vectors in a grouped join, so work is spread and
memory bounded at any size; the best k over all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.words import stored

BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 11
DEPTHS = (1 / 16, 1 / 4, 1 / 2)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def best_of_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the rows and scores of all vectors that can be among its k best.

    Sums stay exact: products are taken as floats only where these hold every integer of
    their size.
    """
    n = len(vectors)
    size = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1)
    kind = np.float32 if size < 1 << 23 else np.float64 if size < 1 << 52 else np.int64
    vectors = vectors.astype(kind)
    raising, lowering = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    by_value = np.sort(vectors, axis=0)
    lowest, highest = by_value[0], by_value[-1]
    found: list[tuple[np.ndarray, np.ndarray]] = [None] * len(queries)
    open_queries = np.arange(len(queries))
    for depth in DEPTHS if n > 8 * k else ():
        read = int(n * depth)
        top, bottom = by_value[n - read], by_value[read - 1]
        most = np.maximum(vectors, top), np.minimum(vectors, bottom)
        # Values beyond top or bottom have been read; the others lie between there and the list's far end.
        least = np.where(vectors > top, vectors, lowest), np.where(vectors < bottom, vectors, highest)
        for part in np.array_split(open_queries, max(1, len(open_queries) // 256)):
            up, down = raising[part], lowering[part]
            lower = up @ least[0].T + down @ least[1].T
            reached = np.partition(lower, n - k, axis=1)[:, n - k]
            upper = up @ most[0].T + down @ most[1].T
            able = upper >= reached[:, None]
            for query, rows in zip(part[able.sum(1) <= max(4 * k, n // 16)], able[able.sum(1) <= max(4 * k, n // 16)]):
                rows = np.flatnonzero(rows)
                found[query] = rows, vectors[rows] @ queries[query].astype(kind)
        open_queries = np.array([q for q in open_queries if found[q] is None], int)
    for part in np.array_split(open_queries, max(1, len(open_queries) // 256)):
        # All lists are read to their ends: both bounds are the score.
        scores = queries[part].astype(kind) @ vectors.T
        for query, row in zip(part, scores):
            rows = np.flatnonzero(row >= np.partition(row, n - k)[n - k]) if n > k else np.arange(n)
            found[query] = rows, row[rows]
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors, all if there are fewer.

    Both tables have row (unique over both; equal where a query is itself a vector, which
    then isn't its own candidate), vec_id and vector (array of long). Ties go to the
    smaller vec_id. Repeated rows are queries and candidates each. Shorter vectors count
    as filled up with zeros.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    n_blocks, n_groups = -(-n_vectors // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def placed(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # Columns of its own: queries may stem from the same table as vectors.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns]).withColumns({own: F.pmod(F.xxhash64("row"), F.lit(n_own)).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))}).groupBy("block", "group")

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(block) and len(group):
            width = max(block["vector"].map(len).max(), group["vector"].map(len).max())
            ids, rows = block["vec_id"].to_numpy(), block["row"].to_numpy()
            # One more than k, for a query that finds itself.
            best = best_of_block(_matrix(group["vector"], width), _matrix(block["vector"], width), k + 1)
            for query, row, (found, scores) in zip(group["vec_id"], group["row"], best):
                found, scores = found[rows[found] != row], scores[rows[found] != row].astype(np.int64)
                order = np.lexsort((ids[found], -scores))[:k]
                parts.append(pd.DataFrame({"query_id": query, "row": row, "vec_id": ids[found][order], "score": scores[order]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "row": [], "vec_id": [], "score": []}, dtype="int64")

    found = (placed(vectors, "block", n_blocks, "group", n_groups)
             .cogroup(placed(queries, "group", n_groups, "block", n_blocks))
             .applyInPandas(search, "query_id long, row long, vec_id long, score long"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(row, vec_id, vector) with each component x as floor(scale * x).

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return stored(embeddings.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("vector")), "vectors")


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = quantised(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
