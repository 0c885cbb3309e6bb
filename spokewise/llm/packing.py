"""Best-fit bin packing of documents into training sequences, with conflict constraints."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Collection, Hashable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    btrim,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from spokewise.llm.rows import row_key
from spokewise.llm.words import WHITESPACE, words_with_whitespace, word_count
from spokewise.sources.scratch import materialize

_PLACEMENT_COLUMNS = (
    "sequence_id offset length doc_id copy start source cluster row_key".split()
)


class _Piece(NamedTuple):
    """A document piece's length, with bitmaps of its source, conflicting sources and clusters."""

    length: int
    source: int
    avoided: int
    clusters: int


# A piece's sequence number and offset within that sequence. Both are None for an empty piece.
_Placement = tuple[int | None, int | None]


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return the packing metadata for each row: `row_key`, `source`, `size` and `cluster`.

    The size is in words unless a token count column is given. `cluster` groups exact duplicates;
    replace it to separate near-duplicates as well. Other columns are ignored.
    """
    size = word_count("text") if size is None else size.cast("long")
    return docs.select(
        row_key(), "source", size.alias("size"), xxhash64("text").alias("cluster")
    )


def pack_sequences(
    doc_metadata: DataFrame,
    capacity: int = 2048,
    max_sources: int = 3,
    apart: Collection[tuple[str | None, str | None]] = (),
    shard_size: int = 4000,
) -> DataFrame:
    """Pack the output of `measure_documents` into sequences of up to `capacity` tokens.

    Only documents longer than `capacity` are split, into full sequences and one remainder. Pieces
    are packed by best-fit decreasing: longest first, each into the fullest sequence with enough
    space and no conflict. They are grouped by source instead if that needs fewer sequences. A
    sequence holds at most one piece per `doc_id` or `cluster`, at most `max_sources` sources, and
    no pair of sources listed in `apart`. Pairing a source with itself limits it to one piece per
    sequence.

    Returns one row per piece with `sequence_id`, `offset` in the sequence, `length`, `doc_id`,
    `copy`, `start` in the document, `source`, `cluster` and `row_key`. Pieces are hash-partitioned
    into shards of about `shard_size`, which spreads out each source and cluster and is
    deterministic across runs.

    Duplicate rows are all packed, with `copy` numbering them from 0. A row with a null or zero
    size yields one zero-length piece with no sequence. A null source is treated as a separate
    source; null ids and clusters never conflict. Empty input returns no rows.
    """
    if min(capacity, max_sources, shard_size) < 1:
        raise ValueError("capacity, max_sources and shard_size must be positive")
    pieces = materialize(_split_into_pieces(doc_metadata, capacity))
    num_shards = max(1, math.ceil(pieces.count() / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        lengths, sources, ids, clusters = (
            shard[name].to_pylist()
            for name in ("length", "source", "doc_id", "cluster")
        )
        bitmaps = (*_source_bitmaps(sources, apart), _cluster_bitmaps(ids, clusters))
        sorted_pieces = list(map(_Piece, lengths, *bitmaps))
        seq_nums, offsets = zip(
            *_choose_best_packing(sorted_pieces, capacity, max_sources)
        )
        shard = shard.append_column("number", pa.array(seq_nums, pa.int64()))
        return shard.append_column("offset", pa.array(offsets, pa.int64()))

    sharded = pieces.withColumn("draw", xxhash64(*pieces.columns)).withColumn(
        "shard", pmod("draw", lit(num_shards))
    )
    packed = sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{sharded.schema.toNullable().toDDL()}, number long, offset long"
    )
    return packed.withColumn(
        "sequence_id", col("number") * num_shards + col("shard")
    ).select(*_PLACEMENT_COLUMNS)


def build_sequence_texts(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the ordered `doc_ids` and `texts` per `sequence_id`. Placements must be in words."""
    piece = struct("sequence_id", "offset", "start", "length")
    grouped_placements = placements.where("length > 0").groupBy("row_key", "copy")
    doc_pieces = (
        docs.select(row_key(), "text")
        .dropDuplicates(["row_key"])
        .join(grouped_placements.agg(collect_list(piece).alias("pieces")), "row_key")
        .select(
            "row_key.doc_id", "pieces", words_with_whitespace("text").alias("words")
        )
    )

    def add_piece_text(piece: Column) -> Column:
        words = F.slice(
            "words", (piece.start + 1).cast("int"), piece["length"].cast("int")
        )
        return piece.withField("text", btrim(array_join(words, ""), lit(WHITESPACE)))

    # Referencing `words` outside the lambda stops Spark from re-splitting the text for each piece.
    texts = when(isnotnull("words"), transform("pieces", add_piece_text))
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "text")))
    return (
        doc_pieces.select("doc_id", inline(texts))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr("sequence_id", "pieces.doc_id AS doc_ids", "pieces.text AS texts")
    )


def _split_into_pieces(doc_metadata: DataFrame, capacity: int) -> DataFrame:
    size = greatest("size", lit(0))
    starts = sequence(lit(0), greatest(size - 1, lit(0)), lit(capacity))
    return (
        doc_metadata.groupBy("row_key", "source", "cluster", "size")
        .count()
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("start", explode(starts))
        .withColumn("length", least(size - col("start"), lit(capacity)))
        .select(
            "row_key", "row_key.doc_id", "copy", "start", "length", "source", "cluster"
        )
    )


def _source_bitmaps(
    sources: Sequence[str | None], apart: Iterable[tuple[str | None, str | None]]
) -> tuple[list[int], list[int]]:
    """Return each piece's source bit and its bitmap of conflicting sources."""
    bits = {source: 1 << index for index, source in enumerate(dict.fromkeys(sources))}
    conflicts = defaultdict(int)
    for left, right in apart:
        conflicts[left] |= bits.get(right, 0)
        conflicts[right] |= bits.get(left, 0)
    return [bits[source] for source in sources], [
        conflicts[source] for source in sources
    ]


def _cluster_bitmaps(*columns: Sequence[Hashable]) -> list[int]:
    """Return a bitmap per piece, with one bit for each non-null value shared with another piece."""
    piece_keys = [list(enumerate(values)) for values in zip(*columns)]
    counts = Counter(chain.from_iterable(piece_keys))
    shared_keys = [
        key for key, count in counts.items() if count > 1 and key[1] is not None
    ]
    bits = {key: 1 << index for index, key in enumerate(shared_keys)}
    return [sum(bits.get(key, 0) for key in keys) for keys in piece_keys]


def _choose_best_packing(
    pieces: Sequence[_Piece], capacity: int, max_sources: int
) -> list[_Placement]:
    """Return best-fit placements using input order, or source order if it needs fewer sequences.

    When sorted only by length, the shortest pieces arrive after most open sequences have reached
    `max_sources`. Sorting by source puts them right after the longer pieces whose gaps they can
    fill.
    """
    indices = range(len(pieces))
    packings = (
        dict(
            zip(
                order,
                _pack_best_fit(
                    (pieces[index] for index in order), capacity, max_sources
                ),
            )
        )
        for order in (indices, sorted(indices, key=lambda index: pieces[index].source))
    )
    placements = min(
        packings, key=lambda packing: len({seq_num for seq_num, _ in packing.values()})
    )
    return [placements[index] for index in indices]


def _pack_best_fit(
    pieces: Iterable[_Piece], capacity: int, max_sources: int
) -> Iterator[_Placement]:
    """Yield each piece's placement in the best-fitting conflict-free sequence, or in a new one."""
    # Sequences sorted by remaining capacity, as (remaining, seq_num, sources, clusters).
    open_sequences: list[tuple[int, int, int, int]] = []
    num_sequences = 0
    for length, source, conflicting_sources, cluster in pieces:
        if length == 0:
            yield None, None
            continue
        for index in range(bisect_left(open_sequences, (length,)), len(open_sequences)):
            remaining, seq_num, sources, clusters = open_sequences[index]
            conflicts = clusters & cluster or sources & conflicting_sources
            if not conflicts and (sources | source).bit_count() <= max_sources:
                del open_sequences[index]
                break
        else:
            remaining = capacity
            seq_num = num_sequences
            sources = 0
            clusters = 0
            num_sequences += 1
        if remaining > length:
            insort(
                open_sequences,
                (remaining - length, seq_num, sources | source, clusters | cluster),
            )
        yield seq_num, capacity - remaining
