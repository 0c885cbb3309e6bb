"""Finding email addresses, IP addresses, card numbers and phone numbers, with SQL functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from spokewise.llm.rows import row_key


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    parts = split(match, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(match)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


class _IdentifierType(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    # The spelling under which different mentions are the same entity.
    canonical: Callable[[Column], Column]


# Possessive repeats and look-behinds change no match, but keep Java from overflowing its stack or
# taking quadratic time on long runs of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
IDENTIFIER_TYPES = {
    "email": _IdentifierType(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _IdentifierType(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address, lower
    ),
    "card": _IdentifierType(r"[0-9](?:[ -]?[0-9]){12,}+", _is_card, _extract_digits),
    "phone": _IdentifierType(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
}

# Every match has one of these, so other texts need only this one quick search.
_PREFILTER_PATTERN = "[0-9@]"


def has_match(text: Column) -> Column:
    """Whether the pattern of any kind matches, be that match valid or not."""
    matches = (text.rlike(kind.pattern) for kind in IDENTIFIER_TYPES.values())
    return text.rlike(_PREFILTER_PATTERN) & reduce(or_, matches)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """One row per valid match: `row_key`, `kind`, `start`, `end` and `entity`.

    Matches of a kind are leftmost and do not overlap, and positions are in code points. `copies` is
    the number of rows with that `row_key`.
    """
    of_kinds = [
        struct(
            lit(name).alias("kind"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("matches"),
            split("text", kind.pattern).alias("gaps"),
        )
        for name, kind in IDENTIFIER_TYPES.items()
    ]
    gaps = col("gaps")

    def described(match: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            match.alias("match"),
            (length(gaps[number]) + length(match)).alias("advance"),
        )

    matches = (
        docs.where(col("text").rlike(_PREFILTER_PATTERN))
        .select(row_key(), "text")
        .select("row_key", inline(array(*of_kinds)))
        .select("row_key", "kind", inline(transform("matches", described)))
    )
    so_far = Window.partitionBy("row_key", "kind").orderBy("number")
    match = col("match")
    entities = [
        when((col("kind") == name) & kind.is_valid(match), kind.canonical(match))
        for name, kind in IDENTIFIER_TYPES.items()
    ]
    return (
        matches.groupBy(*matches.columns)
        .agg(count("*").alias("copies"))
        .withColumn("end", F.sum("advance").over(so_far).cast("int"))
        .withColumns(
            {"start": col("end") - length(match), "entity": coalesce(*entities)}
        )
        .where(isnotnull("entity"))
        .drop("number", "match", "advance")
    )
