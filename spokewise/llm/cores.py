"""Find the dense cores of very large near-duplicate vector clusters to skip pairwise comparisons.

Two vectors within half the threshold angle of the same centroid are guaranteed to match. A core's
edge count therefore follows from its size, and its members are only compared with outside vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from spokewise.llm.vectors import as_scaled_matrix, l2_normalise

# Approximate sample size for finding centroids, and minimum sampled vectors per centroid. Together
# these bound the number of cores. Sampling affects only performance, not results.
_SAMPLE_SIZE = 2048
_MIN_SAMPLED_VECTORS = 4


def assign_core_id(
    vectors: DataFrame, num_rows: int, threshold: float, least_size: int
) -> Column:
    """Return each row's core ID from its `group` and `embedding`, or null if it is in no core.

    Looks for cores in clusters of roughly `least_size` or more distinct vectors, identified by
    `digest`. `num_rows` is the row count of `vectors`.
    """
    if num_rows < least_size:
        return lit(None).cast("long")
    stride = math.ceil(num_rows / _SAMPLE_SIZE)
    hash_col = xxhash64("digest").alias("draw")
    sample = (
        vectors.where(hash_col % stride == 0)
        .select(hash_col, "group", "embedding")
        .distinct()
    )
    min_samples = max(_MIN_SAMPLED_VECTORS, least_size / stride)
    centroids = _find_core_centroids(
        sample.toArrow().sort_by("draw"), threshold, min_samples
    )
    if not centroids:
        return lit(None).cast("long")
    # Cosine of half the threshold angle, plus a margin for floating-point error.
    min_similarity = math.sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("long")
    def find_first_core(groups: pa.Array, embeddings: pa.Array) -> pa.Array:
        unit_vectors = l2_normalise(as_scaled_matrix(embeddings))
        core_ids = np.full(len(groups), -1)
        for core_id, (group, centroid) in enumerate(centroids):
            unassigned = np.flatnonzero((groups.to_numpy() == group) & (core_ids < 0))
            if len(unassigned):
                core_ids[
                    unassigned[
                        unit_vectors[unassigned, : len(centroid)] @ centroid
                        >= min_similarity
                    ]
                ] = core_id
        return pa.array(core_ids, mask=core_ids < 0)

    return find_first_core("group", "embedding")


def _find_core_centroids(
    sample: pa.Table, threshold: float, min_samples: float
) -> list[tuple[int, np.ndarray]]:
    """Return (group, unit centroid) per cluster of `min_samples` or more vectors, largest first."""
    if not len(sample):
        return []
    groups = sample["group"].to_numpy()
    unit_vectors = l2_normalise(as_scaled_matrix(sample["embedding"]))
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        groups[:, None] == groups
    )
    centroids = []
    while (degrees := adjacency.sum(axis=1)).max() >= min_samples:
        seed_index = int(degrees.argmax())
        cluster_mask = adjacency[seed_index].copy()
        dim = len(sample["embedding"][seed_index])
        (centroid,) = l2_normalise(
            unit_vectors[cluster_mask, :dim].sum(axis=0, keepdims=True)
        )
        centroids.append((int(groups[seed_index]), centroid))
        adjacency[:, cluster_mask] = False
    return centroids
