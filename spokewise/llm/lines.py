"""Cross-document line deduplication for boilerplate such as notices, menus and licence texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from spokewise.llm.rows import row_key, unwrap_rows, wide_hash, join_row_results
from spokewise.llm.words import WHITESPACE, ascii_lower, text_or_empty
from spokewise.operators.joins import join_skewed
from spokewise.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate common lines, keeping each only in the largest `doc_id` that contains it.

    Lines are compared after trimming whitespace and lower-casing ASCII letters. A normalised line
    is common if it has at least `min_length` code points and occurs in at least `min_documents`
    documents. Returns every row of `docs` with the remaining lines as `text`, plus `n_lines` and
    `n_dropped`, which replace any existing columns with those names.

    Only line hashes and positions are shuffled, and counts are aggregated before the join, so a
    line can safely occur in every document.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same
    `doc_id` count as one document, and null is the smallest id. Empty input returns no rows.
    """
    joined = join_row_results(
        docs, _find_dropped_positions(docs, min_documents, min_length)
    ).select("row", "dropped", split(text_or_empty("row.text"), "\n").alias("lines"))
    lines = col("lines")
    is_unchanged = isnull("dropped")
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    deduped_text = array_join(
        transform(kept_positions, lambda position: lines[position]), "\n"
    )
    return unwrap_rows(
        joined,
        text=when(is_unchanged, col("row.text")).otherwise(deduped_text),
        n_lines=size(lines).cast("long"),
        n_dropped=when(is_unchanged, 0).otherwise(size("dropped")).cast("long"),
    )


def _find_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line positions to remove, as `dropped`, for each affected `row_key`."""
    stripped = btrim("line", lit(WHITESPACE))
    lines = materialize(
        docs.select(row_key(), "text")
        .select("row_key", posexplode(split("text", "\n")).alias("position", "line"))
        .where(length(stripped) >= min_length)
        .select("row_key", "position", ascii_lower(stripped).alias("line"))
        .withColumn("line", wide_hash("line"))
    )
    common_lines = materialize(
        lines.select("line", "row_key.doc_id")
        .distinct()
        .groupBy("line")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(col("documents") >= min_documents)
        .select("line", "keeper")
    )
    return (
        join_skewed(lines, common_lines, ["line"], "row_key")
        .where(~col("row_key.doc_id").eqNullSafe(col("keeper")))
        .groupBy("row_key")
        .agg(collect_set("position").alias("dropped"))
    )
