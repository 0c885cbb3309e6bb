import numpy as np
import pytest

from spokewise.llm import projection
from spokewise.llm.cores import assign_core_id
from spokewise.llm.projection import cluster_embeddings
from spokewise.llm.queries import embedding_dedup
from tests.llm.samples import (
    EMBEDDINGS_SCHEMA,
    connected_component_labels,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def brute_force_adjacency(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(vectors), dtype=bool)


@pytest.fixture(scope="module")
def planted():
    """Vector pairs on both sides of the threshold, a dense near-duplicate cluster and many exact duplicates."""
    rng = np.random.default_rng(0)
    centre_ids = np.concatenate([np.repeat(np.arange(400), 2), [0] * 600, [1] * 100])
    noise_scales = np.concatenate(
        [np.full(800, 0.27), np.linspace(0.02, 0.3, 600), np.zeros(100)]
    )
    noise = rng.standard_normal((len(centre_ids), 32)) * noise_scales[:, None]
    labels = centre_ids % 2
    labels[::50] = 2
    return rng.standard_normal((400, 32))[centre_ids] + noise, labels


def create_embeddings_df(spark, vectors, labels):
    return create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
    )


@pytest.mark.parametrize("piece", [400, 100], ids=["in_pieces", "with_a_core"])
def test_high_recall_counts_each_edge_once_in_dense_cluster(
    spark, as_if_large, configure, planted, monkeypatch, piece
):
    monkeypatch.setattr(projection, "_PIECE", piece)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    adjacency = brute_force_adjacency(*planted)
    components = connected_component_labels(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    result = cluster_embeddings(
        create_embeddings_df(spark, *planted), window=16, recall=1 - 1e-7
    )
    assert collect_sorted_rows(result) == [
        (n, degree, components[n]) for n, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_core_covers_most_of_dense_cluster_and_forms_clique(spark, planted):
    df = create_embeddings_df(spark, *planted).selectExpr(
        "*", "label AS group", "hash(embedding) AS digest"
    )
    cores = df.withColumn("core", assign_core_id(df, df.count(), 0.93, least_size=200))
    vec_ids, core_ids = zip(
        *collect_sorted_rows(cores.where("core IS NOT NULL"), "vec_id", "core")
    )
    assert set(core_ids) == {0} and len(vec_ids) > 300
    assert brute_force_adjacency(*planted)[np.ix_(vec_ids, vec_ids)].sum() == len(
        vec_ids
    ) * (len(vec_ids) - 1)


def test_lower_recall_finds_most_edges_without_false_positives(spark, planted):
    vectors, labels = (array[:800] for array in planted)
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    clusters = cluster_embeddings(
        create_embeddings_df(spark, vectors, labels), window=16, recall=0.9
    )
    actual = np.array([degree for _, degree, _ in collect_sorted_rows(clusters)])
    assert (actual <= expected).all() and actual.sum() >= 0.9 * expected.sum() > 100


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 0.0]]
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e200, 1e199], 1),
        (None, [3.0, 0.1], 1),
    ]
    rows += [
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0], 1),
    ]
    rows += [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 7)]
    df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), "n_links", "kept"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(embedding_dedup(spark, tmp_path)) == [
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        *((n, 0, n, True) for n in range(3, 19)),
        (None, 3, 1, False),
    ]


def test_handles_empty_input(spark):
    assert cluster_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
