"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct, when

from spokewise.llm.components import with_component_id
from spokewise.llm.rows import row_key, unwrap_rows, join_row_results
from spokewise.llm.vantage import find_near_duplicate_edges
from spokewise.llm.words import iter_encoded
from spokewise.operators.joins import join_skewed
from spokewise.sources.scratch import materialize

# Matches the seed of Spark's `xxhash64` so that shingle hashes can be reproduced in SQL.
_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Only ASCII letters are lower-cased, and a shingle is `shingle_words` words joined by spaces.
    Shorter texts form a single shingle. Returns zero for texts that are null or have no words.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        simhashes = [_fingerprint(text, shingle_words) for text in iter_encoded(texts)]
        return pa.array(simhashes, pa.int64())

    return fingerprints(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 500_000,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per row of `docs`, with `doc_id`, `row_key`, `fingerprint` and `component_id`
    (the smallest `doc_id` in the cluster). Other columns are ignored. Texts are read once and never
    shuffled, and fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint zero and are clustered like any other. Duplicate rows are
    treated as exact duplicates. Rows with a null `doc_id` are clustered but never supply the
    `component_id`, so it is null for a cluster of only such rows. Empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(row_key(), fingerprint("text", shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("row_key.doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_edges(nodes, max_distance, shard_size)
    components = materialize(
        with_component_id(nodes, edges).select("node", "component_id")
    )
    return join_skewed(fingerprints, components, ["node"], "row_key").select(
        "row_key.doc_id", "row_key", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one unchanged row per cluster found by `cluster_by_simhash`.

    Keeps a single copy of the row with the smallest `doc_id`, even if that row is duplicated. If
    every id in a cluster is null, keeps one row per fingerprint.
    """
    fallback_key = when(isnull("component_id"), col("fingerprint")).alias("nameless")
    min_id_rows = clusters.where(col("doc_id").eqNullSafe(col("component_id")))
    representatives = materialize(
        min_id_rows.groupBy("component_id", fallback_key, "row_key")
        .count()
        .groupBy("component_id", "nameless")
        .agg(F.min(struct("row_key", "count")).alias("keeper"))
        .select("keeper.row_key", (col("keeper.count") > 1).alias("is_repeated"))
    )
    deduplicated = join_row_results(
        docs, representatives.where("NOT is_repeated"), "semi"
    )
    if not (duplicates := representatives.where("is_repeated")).isEmpty():
        deduplicated = deduplicated.unionByName(
            join_row_results(docs, duplicates, "semi").dropDuplicates(["row_key"])
        )
    return unwrap_rows(deduplicated)
