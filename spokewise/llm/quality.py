"""Text quality scoring using interpretable rules over text statistics."""

from __future__ import annotations

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, when, xxhash64

from spokewise.llm.rows import unwrap_rows, wrap_rows
from spokewise.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from spokewise.llm.words import iter_encoded, has_words

_PUNCTUATION = ".,;:?'\"()-"
_LINE_ENDINGS = (b".", b"!", b"?", b'"')

# Byte values per character class. Non-ASCII characters count as lowercase, by their leading byte.
_CHAR_CLASSES = {
    "small": [*string.ascii_lowercase.encode(), *range(0xC0, 0x100)],
    "capital": list(string.ascii_uppercase.encode()),
    "digit": list(string.digits.encode()),
    "blank": list(string.whitespace.encode()),
    "punctuation": list(_PUNCTUATION.encode()),
    "symbol": [ord(char) for char in string.punctuation if char not in _PUNCTUATION],
}
_CHAR_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), members) for members in _CHAR_CLASSES.values()], float
)


def _compute_statistics(text: bytes) -> dict[str, float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    byte_probs = byte_counts[byte_counts > 0] / len(text)
    class_counts = dict(zip(_CHAR_CLASSES, (_CHAR_CLASS_MASKS @ byte_counts).tolist()))
    num_chars = sum(class_counts.values())
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    repeated_bigrams = max(len(words) - 1, 0) - len(set(zip(words, words[1:])))
    return {
        **{
            f"{char_class}_share": count / max(num_chars, 1)
            for char_class, count in class_counts.items()
        },
        "byte_entropy": float(byte_probs @ np.log2(1 / byte_probs)),
        "words": len(words),
        "word_length": (num_chars - class_counts["blank"]) * per_word,
        "short_word_share": sum(n for word, n in word_counts.items() if len(word) <= 3)
        * per_word,
        "distinct_word_share": len(word_counts) * per_word,
        "top_word_share": max(word_counts.values(), default=0) * per_word,
        "doubled_word_share": sum(map(operator.eq, words, words[1:])) * per_word,
        "repeated_pair_share": repeated_bigrams * per_word,
        "words_per_line": len(words) * per_line,
        "repeated_line_share": (len(lines) - len(set(lines))) * per_line,
        "ended_line_share": sum(line.endswith(_LINE_ENDINGS) for line in lines)
        * per_line,
    }


STATISTICS = tuple(_compute_statistics(b""))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTICS` for the full text. All fields are 0 for null or empty text."""
    struct_type = pa.struct([(name, pa.float64()) for name in STATISTICS])

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(text) for text in iter_encoded(texts)], struct_type
        )

    return statistics_udf(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a classifier that predicts `quality` from `text`, joining `labels` to `docs` on `doc_id`.

    Samples at most `max_examples` labelled documents by a hash of their ids and collects only
    their statistics to the driver. Print the model to inspect its rules.

    Labels with a null id, a value other than 0 or 1, or no matching document with words are
    ignored. Duplicate rows count once, and conflicting labels resolve to 0. With no training
    examples, the model always predicts 0.75.
    """
    hash_order = (xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .where(has_words("text"))
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .distinct()
        .orderBy(*hash_order, *STATISTICS)
        .limit(max_examples)
        .toArrow()
    )
    features = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
    return fit_rule_ensemble(
        features, STATISTICS, examples["quality"].to_numpy(), penalty
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `score` from 0 to 1 to each row, based only on its full `text`, without a shuffle.

    Text that is null or has no words scores 0, and identical texts get the same score. An existing
    `score` column is replaced. Empty input returns no rows.
    """
    with_statistics = wrap_rows(docs, text_statistics("text").alias("statistics"))
    statistics = col("statistics")
    score = when(statistics.words > 0, model.probability(statistics)).otherwise(0.0)
    return unwrap_rows(with_statistics, score=score)
