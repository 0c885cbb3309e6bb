import numpy as np

from spokewise.llm import search
from spokewise.llm.plain_sql import TOP_K_SEARCH
from spokewise.llm.queries import top_k_search
from spokewise.llm.search import build_index, quantise_embeddings
from tests.llm.samples import (
    EMBEDDINGS_SCHEMA,
    run_reference_sql,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_sharded_block_search_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    embeddings = rng.standard_normal((900, 12)) * rng.choice([0.01, 1, 30], (900, 1))
    embeddings[::3] = embeddings[0]
    embeddings[1::9] = embeddings[1] + rng.standard_normal((100, 12)) / 1000
    vectors = quantise_embeddings(
        create_df(spark, EMBEDDINGS_SCHEMA, enumerate(embeddings.tolist()))
    )
    index = build_index(vectors, shard_components=2000)
    assert index.shards == 6

    quantised = np.floor(1024 * embeddings).astype(np.int64)
    expected = []
    for query_id in range(0, 900, 20):
        scores = quantised @ quantised[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert (
        collect_sorted_rows(
            index.search(vectors.where("vec_id % 20 = 0"), block_size=10)
        )
        == expected
    )


def test_score_bounds_prune_most_exact_vector_reads():
    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            read_indices.extend(indices)
            return np.asarray(self)[indices]

    rng, read_indices = np.random.default_rng(0), []
    exact_vectors = rng.integers(-500, 500, (5000, 16))
    query = rng.integers(-500, 500, 16)
    estimates = (exact_vectors // 4 * 4 + 1.5) @ query
    error_bound = 1.5 * np.abs(query).sum()
    top_indices, _ = search._refine_top_k(
        query, estimates, error_bound, exact_vectors.view(ReadTrackingArray), 10
    )
    assert (
        top_indices.tolist()
        == np.argsort(-(exact_vectors @ query), kind="stable")[:10].tolist()
    )
    assert len(read_indices) <= 30


def test_handles_edge_case_rows(spark):
    step = 1 / 1024
    invalid_vectors = [None, [1.0, None], [np.nan, 1.0], [1.0, -np.inf], [1e30, 1.0]]
    rows = [
        (1, [2 * step, -0.5 * step]),
        *[(2, [0.0, 0.0])] * 2,
        (3, []),
        (4, [3 * step]),
    ]
    rows += [(5, [0.0, step, 9.0]), (None, [1.0, 1.0]), *enumerate(invalid_vectors, 6)]
    vectors = quantise_embeddings(
        with_conflicting_columns(
            create_df(spark, EMBEDDINGS_SCHEMA, rows), "score", "rank"
        )
    )
    index = build_index(vectors, shard_components=1)
    result = index.search(vectors.where("vec_id IN (1, 3) OR vec_id > 5"))
    assert collect_sorted_rows(result, "query_id", "rank", "vec_id", "score") == [
        *[(1, 1, 4, 6), (1, 2, 2, 0), (1, 3, 3, 0), (1, 4, 5, -1)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 4, 0), (3, 4, 5, 0)],
    ]
    empty_df = quantise_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, []))
    assert (
        index.search(empty_df).isEmpty()
        and build_index(empty_df).search(vectors).isEmpty()
    )


def test_sample_results_match_reference_sql(spark, sample_data):
    expected = run_reference_sql(
        TOP_K_SEARCH, sample_data / "sf0.1" / "embeddings.parquet"
    )
    assert_same_rows(top_k_search(spark, sample_data / "sf0.1"), expected)
