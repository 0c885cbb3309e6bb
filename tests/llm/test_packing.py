import random
from collections import defaultdict

import pytest

from spokewise.llm.packing import (
    measure_documents,
    pack_sequences,
    build_sequence_texts,
)
from spokewise.llm.queries import sequence_packing, simhash_dedup
from tests.llm.samples import documents, prose, with_conflicting_columns
from tests.support.compare import collect_sorted_rows


def group_by_sequence(placements):
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(
        placements.where("length > 0").collect(), key=lambda chunk: chunk.offset
    ):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    return list(chunks_by_sequence.values())


def packed_ids(spark, rows, **constraints):
    placements = pack_sequences(
        measure_documents(documents(spark, rows)), capacity=10, **constraints
    )
    return sorted(
        [chunk.doc_id for chunk in chunks] for chunks in group_by_sequence(placements)
    )


def test_assigns_chunk_to_best_fit_sequence_without_conflicts(spark):
    sources = {8: "a", 7: "b", 6: "c", 2: "c"}
    rows = [(size, prose(size, size), None, source) for size, source in sources.items()]
    assert packed_ids(spark, rows) == [[6], [7], [8, 2]]
    assert packed_ids(spark, rows, apart=[("a", "c")]) == [[6], [7, 2], [8]]
    assert packed_ids(spark, rows, max_sources=1) == [[6, 2], [7], [8]]
    assert packed_ids(spark, rows, max_sources=1, apart=[("c", "c")]) == [
        [2],
        [6],
        [7],
        [8],
    ]


def test_packs_by_source_when_source_limit_would_underfill_sequences(spark):
    # Each source has chunks of 1, 2, 3 and 4 words, which together fill a sequence.
    rows = [(n, prose(n, 1 + n // 40), None, f"site{n % 40}") for n in range(160)]
    expected = [[n + 120, n + 80, n + 40, n] for n in range(40)]
    assert packed_ids(spark, rows, max_sources=2) == expected


def test_satisfies_all_constraints_when_one_third_of_rows_are_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            prose(n, rng.randrange(1, 150)) if n % 3 else "the same",
            None,
            rng.choice("aaabcde"),
        )
        for n in range(900)
    ]
    measured_docs = measure_documents(documents(spark, rows))
    placements = pack_sequences(
        measured_docs, capacity=100, max_sources=2, shard_size=300
    )
    sequences = group_by_sequence(placements)
    for chunks in sequences:
        end_offsets = [chunk.offset + chunk.length for chunk in chunks]
        assert [chunk.offset for chunk in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 100
        assert len({chunk.cluster for chunk in chunks}) == len(chunks)
        assert len({chunk.source for chunk in chunks}) <= 2

    sizes = {doc_id: len(text.split()) for doc_id, text, *_ in rows}
    assert collect_sorted_rows(placements, "doc_id", "start", "length") == [
        (doc_id, start, min(100, size - start))
        for doc_id, size in sizes.items()
        for start in range(0, size, 100)
    ]
    repacked = pack_sequences(
        measured_docs.repartition(5), capacity=100, max_sources=2, shard_size=300
    )
    assert collect_sorted_rows(repacked.drop("row_key")) == collect_sorted_rows(
        placements.drop("row_key")
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    long_text = prose(1, 50_001).replace("w1 ", "w1\n\t")
    rows = [
        (1, None),
        (2, " "),
        *[(3, "a b")] * 2,
        (3, "a"),
        (None, "c d", None, "s"),
        (4, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "offset", "length", "copy")
    placements = pack_sequences(measure_documents(docs), capacity=100)
    empty_placements = placements.where("length = 0")
    assert collect_sorted_rows(empty_placements, "doc_id", "sequence_id") == [
        (1, None),
        (2, None),
    ]
    assert (
        len(set(collect_sorted_rows(placements.where("doc_id = 3"), "sequence_id")))
        == 3
    )

    texts = {
        (row.sequence_id, doc_id): text
        for row in build_sequence_texts(docs, placements).collect()
        for doc_id, text in zip(row.doc_ids, row.texts)
    }
    ordered_chunks = collect_sorted_rows(
        placements.where("doc_id = 4"), "start", "sequence_id"
    )
    assert (
        " ".join(texts[sequence_id, 4] for _, sequence_id in ordered_chunks).split()
        == long_text.split()
    )
    short_texts = [text for (_, doc_id), text in texts.items() if doc_id != 4]
    assert sorted(short_texts) == ["a", "a b", "a b", "c d"]
    assert pack_sequences(measure_documents(documents(spark, []))).isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_packs_sample_data_efficiently_and_separates_near_duplicates(
    spark, sample_data, size
):
    component_ids = dict(
        collect_sorted_rows(
            simhash_dedup(spark, sample_data / size), "doc_id", "component_id"
        )
    )
    sequences = group_by_sequence(sequence_packing(spark, sample_data / size))
    assert all(
        len({component_ids[chunk.doc_id] for chunk in chunks}) == len(chunks)
        for chunks in sequences
    )
    assert sum(
        chunk.length for chunks in sequences for chunk in chunks
    ) > 0.98 * 2048 * len(sequences)
