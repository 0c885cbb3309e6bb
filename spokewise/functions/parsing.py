"""Strict parsing of exported text fields into typed values, and ASCII case folding."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, when
from pyspark.sql.types import BooleanType, DataType, DateType, IntegralType, StringType

# A plain cast would also accept padding, a plus sign, "2025-6" and the year 0.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return when(text.isin("t", "f"), text == "t")
    if isinstance(data_type, StringType):
        return when(text != "", text)
    raise TypeError(f"Export files have no notation for {data_type.simpleString()}")


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z, using the much faster `lower` for pure ASCII strings."""
    is_ascii = octet_length(text) == length(text)
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(lowered)
