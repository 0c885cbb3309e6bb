"""Join helpers that handle data skew, Bloom filtering and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from spokewise.operators.skew import (
    estimate_size_bytes,
    find_hot_keys,
    find_hot_pairs,
    fits_broadcast,
)

# Lookup tables up to this size are broadcast even when automatic broadcast joins are disabled.
_MAX_LOOKUP_TABLE_BYTES = 1024 * 1024

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. With eight
# million keys, the false positive rate is about 5%.
_BLOOM_WORDS = 1 << 20


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join where `left` may be skewed on the join keys.

    If `right` is small, Spark broadcasts it and avoids a shuffle. Otherwise hot keys are salted by
    hashing the `salt_by` column, with a salt count based on each key's row count, and only the
    matching rows in `right` are replicated for every salt. Adaptive query execution alone is not
    enough: it does not split a skewed partition if the next step joins or groups on the same key.

    If `left` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as
    `like` for hot key detection.
    """
    if fits_broadcast(right) or not (hot_keys := find_hot_keys(like or left, keys)):
        return left.join(right, list(keys), how)

    num_salts = hot_keys.pieces
    salted = left.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform an inner join where both sides may be skewed on the join keys.

    Hot keys are salted on a square grid. Each left row is replicated across one grid row and each
    right row across one grid column, so every pair matches exactly once and the work is spread
    over many tasks.
    """
    if not (hot_keys := find_hot_pairs(left, right, keys)):
        return left.join(right, list(keys))

    grid_size = when(hot_keys.is_hot, ceil(2 * sqrt(hot_keys.pieces))).otherwise(1)

    def add_salts(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(xxhash64(id_col), grid_size))
        return salted.withColumn(replica_col, explode(sequence(lit(0), grid_size - 1)))

    # An explicit partition count stops Spark from coalescing grid cells whose input is small.
    salted_keys = [*keys, "_line", "_column"]
    return (
        add_salts(left, left_id, "_line", "_column")
        .repartition(left.sparkSession._jconf.numShufflePartitions(), *salted_keys)
        .join(add_salts(right, right_id, "_column", "_line"), salted_keys)
        .drop("_line", "_column")
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` may be in `keys_df`, using a Bloom filter to avoid shuffling `df`.

    The result contains every matching row and may include false positives.
    """
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, pos).cast("int")
        )
        for pos in (40, 46, 52)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`.

    If the keys are too large to broadcast, a Bloom filter drops most unmatched rows before the
    shuffle.
    """
    keys = keys_df.select(key)
    if not fits_broadcast(keys):
        df = bloom_prefilter(df, keys, key)
    return df.join(keys, key, "left_semi").select(*df.columns)


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table. Its columns are null where the key is null or unmatched."""
    is_small = estimate_size_bytes(lookup_df) <= _MAX_LOOKUP_TABLE_BYTES
    return df.join(broadcast(lookup_df) if is_small else lookup_df, key, "left")


def select_keys_with_marker(df: DataFrame, key: str, marker_col: str) -> DataFrame:
    """Select the join key and a marker column that identifies matches after an outer join."""
    return df.select(key, lit(True).alias(marker_col))
