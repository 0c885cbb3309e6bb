"""Text and tokenisation utilities. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    split,
    translate,
    when,
)

WHITESPACE = " \t\n\v\f\r"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return regexp_count(text_or_empty(text), lit(f"{_NON_WHITESPACE_PATTERN}+")).cast(
        "long"
    )


def has_words(text: Column | str) -> Column:
    return text_or_empty(text).rlike(_NON_WHITESPACE_PATTERN)


def words_with_whitespace(text: Column | str) -> Column:
    """Split text into words, keeping leading whitespace so that concatenation restores the text."""
    return split(text, f"(?<={_NON_WHITESPACE_PATTERN})(?={_WHITESPACE_PATTERN})")


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, using the much faster `lower` when the text is all ASCII."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def iter_encoded(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over a batch of texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_decoded(texts: pa.Array) -> Iterator[str]:
    """Iterate over a batch of texts as strings, treating nulls as empty.

    Spark allows invalid UTF-8, which is replaced with U+FFFD here.
    """
    return (text.decode(errors="replace") for text in iter_encoded(texts))
