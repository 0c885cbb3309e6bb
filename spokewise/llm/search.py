"""Exact top-k inner product search using vector-approximation files (VA-files).

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998). Here the nearest neighbour has the
highest score, so the paper's lower bound on distance corresponds to an upper bound on score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from spokewise.llm.rows import shard_count
from spokewise.llm.vectors import as_matrix, is_finite
from spokewise.sources.scratch import materialize

# A cell index fits in one byte.
_CELLS_PER_DIMENSION = 256

# Limiting the squared norm ensures that no inner product overflows a long.
_MAX_SQUARED_LENGTH = float(1 << 62)

# Bounds are computed in floating point, so widen them by this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 1e-10

# Number of query-vector pairs whose bounds a task keeps in memory at once.
_PAIRS_PER_BATCH = 1 << 21

_FILE_SCHEMA = """shard long, ids binary, lows array<long>, widths array<long>, cells binary,
    exact binary, exact_type string"""


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return one `vector` per `vec_id`, mapping each `embedding` component x to floor(`scale` * x).

    Drops null ids and vectors that are null, have a null or non-finite component, or have a norm
    large enough for a score to overflow a long. Duplicate ids keep the lexicographically smallest
    vector. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    quantised = transform(scaled, lambda x: floor(x))
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.where(isnotnull("vec_id") & is_finite(col("embedding")))
        .where(squared_norm <= _MAX_SQUARED_LENGTH)
        .select(col("vec_id").cast("long"), quantised.alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index that stores each shard's VA-file alongside its exact vectors."""

    files: DataFrame
    shards: int

    def search(
        self, queries: DataFrame, k: int = 10, block_size: int = 20_000
    ) -> DataFrame:
        """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

        `queries` are rows from `quantise_embeddings`. The vector with the query's own id is
        excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded. An empty
        index or query set returns no rows.

        Each block of about `block_size` queries is cogrouped with each shard, and each group emits
        at most `k` rows per query. Neither side is broadcast, and duplicate vectors cannot inflate
        the shuffle.
        """
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        replicated_queries = queries.select(
            "vec_id",
            "vector",
            _hash_bucket(num_blocks).alias("block"),
            _explode_buckets(self.shards).alias("shard"),
        )
        replicated_files = self.files.withColumn("block", _explode_buckets(num_blocks))
        candidates = (
            replicated_files.groupBy("shard", "block")
            .cogroup(replicated_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda file, block: _search_shard(file, block, k),
                "query_id long, vec_id long, score long",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return candidates.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def build_index(vectors: DataFrame, shard_components: int = 1 << 21) -> VectorIndex:
    """Index the output of `quantise_embeddings` in shards of about `shard_components` values."""
    num_rows, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    shard_size = max(1, shard_components // (dimensions or 1))
    num_shards = shard_count(vectors.sparkSession, num_rows, shard_size)
    sharded = vectors.select(
        "vec_id", "vector", _hash_bucket(num_shards).alias("shard")
    )
    files = sharded.groupBy("shard").applyInArrow(
        _build_approximation_file, _FILE_SCHEMA
    )
    return VectorIndex(materialize(files), num_shards)


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))


def _build_approximation_file(shard: pa.Table) -> pa.Table:
    """Bin each dimension into equal-width cells and record each component's cell index."""
    shard = shard.sort_by("vec_id")
    vectors = as_matrix(shard["vector"], np.int64)
    lows = vectors.min(axis=0)
    widths = (vectors.max(axis=0) - lows) // _CELLS_PER_DIMENSION + 1
    storage_dtype = np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "ids": [shard["vec_id"].to_numpy().tobytes()],
            "lows": [lows],
            "widths": [widths],
            "cells": [((vectors - lows) // widths).astype(np.uint8).tobytes()],
            "exact": [vectors.astype(storage_dtype).tobytes()],
            "exact_type": [storage_dtype.str],
        }
    )


def _search_shard(files: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    for file in files.to_pylist() if len(queries) else ():
        ids = np.frombuffer(file["ids"], np.int64)
        lows = np.array(file["lows"], float)
        widths = np.array(file["widths"], float)
        shape = (len(ids), len(lows))
        exact_vectors = np.frombuffer(file["exact"], file["exact_type"]).reshape(shape)
        radii = (widths - 1) / 2
        centres = (
            lows
            + radii
            + widths * np.frombuffer(file["cells"], np.uint8).reshape(shape)
        )

        truncated = as_matrix(queries["vector"], np.int64)[:, : len(lows)]
        query_vectors = np.pad(truncated, [(0, 0), (0, len(lows) - truncated.shape[1])])
        # Bound the difference between a vector's exact score and its cell-centre estimate.
        error_bounds = np.abs(query_vectors) @ (
            radii + _ROUNDING_TOLERANCE * np.abs(centres).max(axis=0)
        )
        query_ids = queries["vec_id"].to_numpy()
        batch_size = max(1, _PAIRS_PER_BATCH // len(ids))
        for start in range(0, len(query_vectors), batch_size):
            for i, estimates in enumerate(
                query_vectors[start : start + batch_size] @ centres.T, start
            ):
                # Fetch k + 1 because the results may include the query's own vector.
                rows, scores = _refine_top_k(
                    query_vectors[i], estimates, error_bounds[i], exact_vectors, k + 1
                )
                matches = np.stack(
                    [np.full(len(rows), query_ids[i]), ids[rows], scores]
                )
                results.append(matches[:, matches[0] != matches[1]][:, :k])
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _refine_top_k(
    query: np.ndarray,
    estimates: np.ndarray,
    error_bound: float,
    exact_vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` row indices and exact scores, using the bounds to prune `exact_vectors`.

    A row is a candidate if its upper bound is at least the kth highest lower bound. Candidates are
    scored in descending order of upper bound until the next bound is below the kth exact score.
    """
    k = min(k, len(estimates))
    kth_lower_bound = np.partition(estimates, -k)[-k] - error_bound
    candidates = np.flatnonzero(estimates >= kth_lower_bound - error_bound)
    candidates = candidates[np.argsort(-estimates[candidates])]
    rows = scores = np.empty(0, np.int64)
    num_scored = 0
    while num_scored < len(candidates) and (
        num_scored < k or estimates[candidates[num_scored]] + error_bound >= scores[-1]
    ):
        batch = candidates[num_scored : num_scored + max(k, num_scored // 2)]
        num_scored += len(batch)
        rows = np.append(rows, batch)
        scores = np.append(scores, exact_vectors[batch] @ query)
        top_k = np.lexsort((rows, -scores))[:k]
        rows, scores = rows[top_k], scores[top_k]
    return rows, scores
