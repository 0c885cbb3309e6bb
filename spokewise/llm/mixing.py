"""Weighted source mixing with exact word budgets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    try_mod,
    when,
    xxhash64,
)

from spokewise.llm.rows import unwrap_rows, wrap_rows
from spokewise.llm.words import has_words, words_with_whitespace, word_count
from spokewise.operators.joins import join_skewed
from spokewise.sources.scratch import materialize

# Either a mapping from source to weight, where missing sources get 0, or a sequence of weights
# assigned cyclically to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Sampling cutoffs, stored as one row per source and applied without shuffling the texts."""

    docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def shares(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per row."""
        size = col("size")
        sampled_words = _full_copy_count() * size + least(size, _partial_copy_words())
        return join_skewed(self.sizes, self.cuts, ["pool"], "draw").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "pool.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per document for each 0-based `epoch` that samples it.

        The copy at a source's cutoff is truncated to its first words. Rows without words are
        dropped. All columns are preserved, except that an existing `epoch` column is replaced.
        """
        rows = wrap_rows(
            self.docs.where(has_words("text")), *_source_key_and_draw(self.seed)
        )
        num_copies = _full_copy_count() + (_partial_copy_words() > 0).cast("long")
        replicated = (
            join_skewed(rows, self.cuts, ["pool"], "draw", like=self.sizes)
            .where(num_copies > 0)
            .withColumn("epoch", explode(sequence(lit(0), num_copies - 1)))
        )
        epoch, text = col("epoch"), col("row.text")
        truncated = array_join(
            F.slice(words_with_whitespace(text), 1, _partial_copy_words().cast("int")),
            "",
        )
        return unwrap_rows(
            replicated,
            text=when(epoch < _full_copy_count(), text).otherwise(truncated),
            epoch=epoch,
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a corpus of `share` times the total word count, weighted by `source`.

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed
    to the others by weight. A source contributes as many full epochs as fit in its rounded target.
    The remainder is filled with documents in hash order until their cumulative word count
    reaches it.

    A null source is treated as a separate source, and a null text has no words. A null `doc_id`
    is treated like any other id. Duplicate rows are all counted and sampled identically, so if
    they fall on the cutoff, the source is short by less than one word per duplicate. Empty input
    produces an empty mix.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, share, max_epochs) < 0:
        raise ValueError(
            "Weights are needed, and no weight, share or epoch limit may be negative"
        )

    sizes = materialize(
        docs.select(
            "doc_id", *_source_key_and_draw(seed), word_count("text").alias("size")
        )
    )
    sources = sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weight(sources, weights))
    budgets = sources.select(
        "pool",
        "source_size",
        _target_word_count(sources, share, max_epochs).alias("target"),
    ).withColumn("budget", F.round("target").cast("long"))

    sizes_by_hash = sizes.groupBy("pool", "draw").agg(
        F.sum("size").alias("size"), count("*").alias("tied")
    )
    cumulative_sizes = _with_prefix_sum(
        sizes_by_hash, ["pool"], col("draw"), col("size")
    )
    cutoff_rows = (
        join_skewed(cumulative_sizes, budgets, ["pool"], "draw", like=sizes)
        .withColumn("missing", try_mod("budget", "source_size") - col("before"))
        .where("0 <= missing AND missing < size")
        .selectExpr("pool", "draw AS cut_draw", "missing DIV tied AS cut_words")
    )
    epochs = expr("budget DIV greatest(source_size, 1)")
    cutoffs = budgets.withColumn("epochs", epochs).join(cutoff_rows, "pool", "left")
    return MixPlan(docs, sizes, materialize(cutoffs), seed)


def _source_key_and_draw(seed: int) -> tuple[Column, Column]:
    """Return a non-null source join key and a seeded hash that orders the source's documents."""
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    return struct("source").alias("pool"), sort_key.alias("draw")


def _full_copy_count() -> Column:
    return col("epochs") + when(col("draw") < col("cut_draw"), 1).otherwise(0)


def _partial_copy_words() -> Column:
    return when(col("draw") == col("cut_draw"), col("cut_words")).otherwise(0)


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [((source,), float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            weight_rows, "pool struct<source: string>, weight double"
        )
        return sources.join(source_weights, "pool", "left").fillna({"weight": 0.0})
    weight_array = lit([float(weight) for weight in weights])
    ranked = _with_prefix_sum(sources, [], asc_nulls_last("pool.source"), lit(1))
    weight = weight_array[(col("before") % len(weights)).cast("int")]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _target_word_count(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute word targets by scaling weights to the total budget, capped at the epoch limit."""
    weight = col("weight")
    size = col("source_size")
    limit = when(weight > 0, size * max_epochs).otherwise(0)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = limit <= weight * scale
        num_capped, capped_words, uncapped_weight, total_words = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            F.sum(size),
        ).first()
        if uncapped_weight is None or num_capped <= prev_num_capped:
            return least(limit.cast("double"), weight * scale)
        scale = (share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order: Column, value: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` within each group.

    Range partitioning spreads a large group across tasks, and each partition is offset by the
    totals of the preceding ones. Range boundaries are sampled, so the partitions are materialized
    before use to keep them stable.
    """
    keys = [*group_cols, "range"]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order).withColumns(
            {"range": spark_partition_id(), "value": value}
        )
    )

    def sum_preceding(partition_cols: Sequence[str], order_col: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("value").over(window) - col("value")

    totals = partitioned.groupBy(*keys).agg(F.sum("value").alias("value"))
    offsets = totals.select(*keys, sum_preceding(group_cols, "range").alias("start"))
    return partitioned.join(offsets, keys).select(
        *df.columns, (col("start") + sum_preceding(keys, order)).alias("before")
    )
