"""Nearest neighbours through low-dimensional stable projections and kd-trees.

A Gaussian projection to a few dimensions keeps distances up to a known error:
(projected distance / true distance) squared follows a chi-square distribution.
Each block of vectors has a kd-tree over its projections. A query takes the
tree's leaves in order of projected distance, measures the true distance of
their vectors, and stops once the chi-square distribution says that whatever is
left is, at the given confidence, no nearer than the neighbours it has.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 32


def chi_square_quantile(dimensions: int, confidence: float) -> float:
    """The value a chi-square variable with an even number of dimensions stays below with the given probability."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 4
        tail = math.exp(-x) * sum(x ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (2 * x, high) if 1 - tail < confidence else (low, 2 * x)
    return high


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split at the median of the widest dimension until at most LEAF points are left."""
    done, rest = [], [np.arange(len(points))]
    while rest:
        some = rest.pop()
        if len(some) <= LEAF:
            done.append(some)
            continue
        widest = np.argmax(np.ptp(points[some], axis=0))
        some, half = some[np.argsort(points[some, widest], kind="stable")], len(some) // 2
        rest += [some[:half], some[half:]]
    return done


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 dimensions: int, confidence: float, seed: int) -> list[tuple[int, int, float]]:
    """(query_id, vec_id, distance) of each query's k nearest vectors of one block, ties to the smaller id."""
    plane = np.random.default_rng(seed).standard_normal((vectors.shape[1], dimensions))
    flat, flat_queries = vectors @ plane, queries @ plane
    leaves = _leaves(flat)
    order, ends = np.concatenate(leaves), np.cumsum([len(x) for x in leaves])
    ids, vectors, flat = ids[order], vectors[order], flat[order]
    starts = ends - [len(x) for x in leaves]
    low, high = np.minimum.reduceat(flat, starts), np.maximum.reduceat(flat, starts)
    limit, out = chi_square_quantile(dimensions, confidence), []
    for query_id, query, at in zip(query_ids, queries, flat_queries):
        gaps = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=1)
        near = np.argsort(gaps, kind="stable")
        best_ids, best, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 2
        while done < len(near) and (len(best) < k or gaps[near[done]] <= limit * best[-1]):
            rows = np.concatenate([np.arange(starts[x], ends[x]) for x in near[done:done + step]])
            rows = rows[ids[rows] != query_id]
            found = ((vectors[rows] - query) ** 2).sum(axis=1)
            best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, found])
            first = np.lexsort((best_ids, best))[:k]
            best_ids, best = best_ids[first], best[first]
            done, step = done + step, step * 2
        out += zip([query_id] * len(best), best_ids, np.sqrt(best))
    return out


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, every component a finite number."""
    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 10, dimensions: int = 8, confidence: float = 0.95, block_rows: int = 8192,
                    block_queries: int = 16384, seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of `table` for each of its rows where `is_query` holds.

    score is the Euclidean distance in double precision; equal scores go to the
    smaller id. Every vector is indexed. `confidence` is the chance with which
    the search of a block may stop early without missing a neighbour; 1 - it
    bounds the share missed.

    Rows without an id and vectors that are null, all zero or hold a null or
    non-finite component take no part. An id that repeats counts once, with its
    smallest vector. Vectors of another length than the query's are no
    candidates. Other input columns are ignored.
    """
    clean = table.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))) \
        .groupBy(F.col(id_col).cast("long").alias("vec_id")) \
        .agg(F.min(F.col(vector_col).cast("array<double>")).alias("vector"), F.max(is_query).alias("asks"))
    rows, asking = clean.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, chunks = math.ceil(rows / block_rows) or 1, math.ceil(asking / block_queries) or 1
    # Every block of vectors meets every chunk of queries in a task of bounded size.
    held = clean.select("vec_id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    asked = clean.where("asks").select(
        "vec_id", "vector", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"))

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["asks"].to_numpy()
        ids = group["vec_id"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = [] if asks.all() or not asks.any() else search_block(
            ids[~asks], vectors[~asks], ids[asks], vectors[asks], k, dimensions, confidence, seed)
        query, vec, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = held.unionByName(asked).groupBy("block", "chunk", F.size("vector")) \
        .applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding, searched among all of them."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
