"""Near-duplicate detection for embeddings using multi-pass sorting on random projections."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spokewise.llm.components import spanning_edges, with_component_id
from spokewise.llm.cores import assign_core_id
from spokewise.llm.rows import wide_hash
from spokewise.llm.vectors import as_lists, as_scaled_matrix, l2_normalise, is_finite
from spokewise.operators.joins import join_skewed
from spokewise.sources.scratch import materialize

# A sort key is a prefix that identifies an LSH bucket, plus this many bits to order rows within it.
_ORDERING_BITS = 12

# Sixteen adjacent buckets are sorted together, so a window can cross bucket boundaries.
_SEGMENT_BITS = 4
_SEGMENT_KEYS = ("group", "pass", "segment")

# Vectors are compared in matrices of about this many rows and columns.
_TILE_SIZE = 256

# Hot buckets are split into pieces of about this many vectors. Each pair is compared in one task.
_PIECE = 2048

# Number of passes that share a shuffle. Each batch is materialized before the next one starts.
_PASSES_PER_BATCH = 16

# Task output: either a partial `neighbours` count for `node`, or an edge from `node` to `other`.
_PASS_RESULT_SCHEMA = "node long, other long, neighbours long, is_stray boolean"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    window: int = 128,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows with the same `label` whose `embedding` cosine similarity is >= `threshold`.

    Each pass sorts a label's vectors by a random-hyperplane LSH key and compares each vector with
    the next `window` vectors in double precision. If more than `window` vectors share a key prefix,
    that bucket is compared exhaustively, split across tasks, so hot buckets lose no links. The
    number of passes is chosen so that a pair at the threshold is found with probability `recall`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked to it) and
    `component_id` (the smallest `vec_id` in its connected component). Other columns are ignored.
    Identical vectors are deduplicated before the passes, links are counted within tasks instead of
    being emitted, and pairs in the dense core of a very large cluster are known to be linked
    without a comparison.

    Rows with a null label, or a vector that is null, zero or has a null or non-finite component,
    have no links. Vectors of different lengths are never linked. Duplicate rows count as copies. A
    row with a null `vec_id` can be linked but never supplies a `component_id`. Empty input returns
    no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window above 0"
        )
    vector = col("embedding")
    df = embeddings.select("vec_id", "label", "embedding")
    is_valid = isnotnull("label") & is_finite(vector) & exists(vector, lambda x: x != 0)
    df = df.withColumns(
        {
            "digest": when(is_valid, wide_hash("label", "embedding")),
            "group": xxhash64("label", F.size(vector)),
        }
    )
    label_counts = df.groupBy("label").agg(F.count("label").alias("rows"))
    max_label_count, labelled_count = label_counts.agg(
        F.max("rows"), F.sum("rows")
    ).first()
    passes = _ProjectionPasses.suiting(
        max_label_count or 1, threshold, window, recall, seed
    )
    core_id = assign_core_id(
        df.where(is_valid), labelled_count or 0, threshold, 2 * _PIECE
    )

    distinct_vectors = materialize(
        df.where(is_valid)
        .groupBy("digest", "group", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"keys": passes.keys(vector), "core": core_id})
        .withColumn("node", monotonically_increasing_id())
    )
    batch_starts = range(0, passes.count, _PASSES_PER_BATCH)
    results = reduce(
        DataFrame.union,
        (materialize(_run_passes(distinct_vectors, passes, n)) for n in batch_starts),
    )
    clusters = materialize(_merge_pass_results(distinct_vectors, results))
    members = df.select("vec_id", "digest")
    return join_skewed(members, clusters, ["digest"], "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _merge_pass_results(distinct_vectors: DataFrame, results: DataFrame) -> DataFrame:
    """Merge pass results and core membership into `n_links` and `component_id` per `digest`."""
    edges = results.where(isnotnull("other"))
    cross_bucket_edges = edges.where("is_stray").select("node", "other").distinct()
    copy_counts = distinct_vectors.select(
        col("node").alias("other"), col("copies").alias("neighbours")
    )
    neighbour_counts = (
        results.select("node", "neighbours")
        .union(
            cross_bucket_edges.join(copy_counts, "other").select("node", "neighbours")
        )
        .groupBy("node")
        .agg(F.sum("neighbours").alias("neighbours"))
    )
    core_members = distinct_vectors.where(isnotnull("core"))
    # Safe to broadcast: there are fewer cores than vectors in the sample they were derived from.
    cores = broadcast(
        core_members.groupBy("core").agg(
            F.min("node").alias("other"), F.sum("copies").alias("members")
        )
    )
    core_edges = (
        core_members.join(cores, "core").where("node != other").select("node", "other")
    )
    n_links = coalesce("members", "copies") - 1 + coalesce("neighbours", lit(0))
    return (
        with_component_id(
            distinct_vectors, edges.select("node", "other").union(core_edges)
        )
        .join(neighbour_counts, "node", "left")
        .join(cores, "core", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )


def _run_passes(
    distinct_vectors: DataFrame, passes: _ProjectionPasses, first_pass: int
) -> DataFrame:
    """Run a batch of passes, using sliding windows for normal buckets and splitting hot ones."""
    bucket_keys = ["group", "pass", "prefix"]
    keyed = distinct_vectors.select(
        *("node", "first_id", "copies", "group", "core", "embedding"),
        posexplode(F.slice("keys", first_pass + 1, _PASSES_PER_BATCH)).alias(
            "pass", "key"
        ),
    ).withColumns(
        {
            "pass": col("pass") + first_pass,
            "prefix": shiftright("key", _ORDERING_BITS),
            "segment": shiftright("key", _ORDERING_BITS + _SEGMENT_BITS),
        }
    )
    size = col("count")
    largest_core = F.max(when(isnotnull("core"), struct(size, "core")))
    core_size = coalesce(largest_core["count"], lit(0))
    hot_buckets = materialize(
        keyed.groupBy(*bucket_keys, "core")
        .count()
        .groupBy(*bucket_keys)
        .agg(
            F.sum(size).alias("size"),
            ceil((F.sum(size) - core_size) / _PIECE).alias("pieces"),
            ceil(core_size / _PIECE).alias("core_pieces"),
            largest_core["core"].alias("largest_core"),
        )
        .where(col("size") > passes.window)
    )
    joined = join_skewed(keyed, hot_buckets, bucket_keys, "node", "left")
    window_results = (
        joined.where(isnull("pieces"))
        .select(*keyed.columns)
        .repartition(*_SEGMENT_KEYS)
        .sortWithinPartitions("group", "pass", "key", "first_id")
        .mapInArrow(passes.compare_windows, _PASS_RESULT_SCHEMA)
    )
    # Pieces of a bucket's largest core are numbered last and paired only with pieces outside it.
    num_pieces = col("pieces")
    num_core_pieces = col("core_pieces")
    node_hash = xxhash64("node")
    in_core = col("core") == col("largest_core")
    piece_id = when(in_core, num_pieces + pmod(node_hash, num_core_pieces)).otherwise(
        pmod(node_hash, num_pieces)
    )
    num_replicas = when(in_core, num_pieces).otherwise(num_pieces + num_core_pieces)
    piece_results = (
        joined.where(num_replicas > 0)
        .withColumn("piece", piece_id)
        .withColumn("facing", explode(sequence(lit(0), num_replicas - 1)))
        .withColumn("lower_piece", least("piece", "facing"))
        .withColumn("upper_piece", greatest("piece", "facing"))
        .groupBy(*bucket_keys, "lower_piece", "upper_piece")
        .applyInArrow(lambda table: passes.compare_pieces(table), _PASS_RESULT_SCHEMA)
    )
    return (
        window_results if hot_buckets.isEmpty() else window_results.union(piece_results)
    )


class _VectorBatch(NamedTuple):
    """A batch of pass rows as NumPy arrays. Only rows with equal `segments` can be linked."""

    nodes: np.ndarray
    copies: np.ndarray
    passes: np.ndarray
    cores: np.ndarray
    segments: np.ndarray
    scaled: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _VectorBatch:
        scaled = as_scaled_matrix(table["embedding"])
        return cls(
            *(table[name].to_numpy() for name in ("node", "copies", "pass")),
            table["core"].fill_null(-1).to_numpy(),
            np.column_stack([table[name].to_numpy() for name in _SEGMENT_KEYS]),
            scaled,
            l2_normalise(scaled),
        )

    def at(self, indices: slice | np.ndarray) -> _VectorBatch:
        return _VectorBatch(*(array[indices] for array in self))


@dataclass(frozen=True)
class _ProjectionPasses:
    """Configuration and executor-side logic for the projection passes."""

    count: int
    prefix_bits: int
    threshold: float
    window: int
    seed: int
    planes: dict[int, np.ndarray] = field(default_factory=dict, compare=False)

    @classmethod
    def suiting(
        cls, num_rows: int, threshold: float, window: int, recall: float, seed: int
    ) -> _ProjectionPasses:
        """Size the prefix so buckets average at most half a window, with enough passes for `recall`."""
        prefix_bits = max(1, math.ceil(math.log2(2 * num_rows / window)))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
        num_passes = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        return cls(num_passes, prefix_bits, threshold, window, seed)

    def keys(self, vector: Column) -> Column:
        """Return a vector's LSH key for each pass, with one sign bit per hyperplane."""

        @arrow_udf("array<long>")
        def compute_keys(vectors: pa.Array) -> pa.Array:
            tiles = _split_into_tiles(as_scaled_matrix(vectors))
            return as_lists(np.concatenate([self._keys_of(tile) for tile in tiles]))

        return compute_keys(vector)

    def _keys_of(self, scaled: np.ndarray) -> np.ndarray:
        """Compute LSH keys. Rounding to integers keeps products exact, so keys match across tasks."""
        bits = self.prefix_bits + _ORDERING_BITS
        dimensions = scaled.shape[1]
        if dimensions not in self.planes:
            sample_normal = np.random.default_rng(self.seed).standard_normal
            self.planes[dimensions] = np.rint(
                sample_normal((dimensions, self.count * bits)) * 2**10
            )
        sign_bits = np.rint(scaled * 2**15) @ self.planes[dimensions] > 0
        return sign_bits.reshape(-1, self.count, bits) @ (1 << np.arange(bits))

    def compare_windows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare each row of a sorted stream with the preceding `window` rows in its segment."""
        overlap: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*overlap, batch])
            vectors, results = _VectorBatch.of(table), []
            for start in range(len(table) - len(batch), len(table), _TILE_SIZE):
                current = np.arange(start, min(start + _TILE_SIZE, len(table)))
                preceding = np.arange(max(0, start - self.window), current[-1])
                offsets = current[:, None] - preceding
                in_window = (offsets > 0) & (offsets <= self.window)
                results.append(
                    self._compare(vectors.at(current), vectors.at(preceding), in_window)
                )
            yield from pa.concat_tables(results).combine_chunks().to_batches()
            overlap = table[-self.window :].to_batches()

    def compare_pieces(self, table: pa.Table) -> pa.Table:
        """Compare two pieces of a hot bucket, or one piece with itself."""
        vectors = _VectorBatch.of(table)
        piece_ids = table["piece"].to_numpy()
        lower = table["lower_piece"][0].as_py()
        upper = table["upper_piece"][0].as_py()
        left_indices = np.flatnonzero(piece_ids == lower)
        right = vectors.at(piece_ids == upper)
        return pa.concat_tables(
            self._compare(
                left, right, (lower != upper) | (left.nodes[:, None] < right.nodes)
            )
            for left in map(vectors.at, _split_into_tiles(left_indices))
        )

    def _compare(
        self, left: _VectorBatch, right: _VectorBatch, candidate_mask: np.ndarray
    ) -> pa.Table:
        """Find links among the candidate pairs, counting each link once across all passes.

        Pairs in the same bucket are always compared, so a link is counted in the first pass where
        its vectors share a bucket. Pairs that never share one (`is_stray`) are found only when a
        window crosses a bucket boundary. These are rare, and are emitted in both directions to be
        deduplicated downstream.
        """
        linked = candidate_mask & (
            left.directions @ right.directions.T >= self.threshold
        )
        linked &= (left.cores[:, None] != right.cores) | (right.cores < 0)
        row_mask = linked.any(axis=1)
        column_mask = linked.any(axis=0)
        left, right, linked = (
            left.at(row_mask),
            right.at(column_mask),
            linked[row_mask][:, column_mask],
        )
        for left_key, right_key in zip(left.segments.T, right.segments.T):
            linked &= left_key[:, None] == right_key

        counted = np.zeros_like(linked)
        prefixes = (
            self._keys_of(side.scaled).T >> _ORDERING_BITS for side in (left, right)
        )
        for pass_index, (left_key, right_key) in enumerate(zip(*prefixes)):
            first_collision = linked & (
                left_key[:, None] == np.ascontiguousarray(right_key)
            )
            counted |= first_collision & (left.passes == pass_index)[:, None]
            linked ^= first_collision

        def get_endpoints(pair_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            left_indices, right_indices = np.nonzero(pair_mask)
            return left.nodes[left_indices], right.nodes[right_indices]

        nodes = np.concatenate([left.nodes, right.nodes])
        cross_bucket_edges = get_endpoints(linked)
        link_counts = np.concatenate([counted @ right.copies, left.copies @ counted])
        return pa.concat_tables(
            [
                _build_pass_results(
                    nodes[link_counts > 0], neighbours=link_counts[link_counts > 0]
                ),
                _build_pass_results(*spanning_edges(*get_endpoints(counted))),
                _build_pass_results(
                    np.concatenate(cross_bucket_edges),
                    np.concatenate(cross_bucket_edges[::-1]),
                    is_stray=True,
                ),
            ]
        )


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_TILE_SIZE, len(rows), _TILE_SIZE))


def _build_pass_results(
    node: np.ndarray,
    other: np.ndarray | None = None,
    neighbours: np.ndarray | None = None,
    is_stray: bool = False,
) -> pa.Table:
    columns = {"node": node, "other": other, "neighbours": neighbours}
    nulls = pa.nulls(len(node), pa.int64())
    columns = {
        name: nulls if values is None else values for name, values in columns.items()
    }
    return pa.table(columns | {"is_stray": np.full(len(node), is_stray)})
