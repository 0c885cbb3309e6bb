"""Column expressions for labelling and binning rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, floor, lit, log2, when


def _label_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, label) for label, condition in conditions.items()]


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none is true."""
    return coalesce(*_label_columns(conditions), lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return all matching labels, comma-separated in order, or an empty string if none match."""
    return concat_ws(",", *_label_columns(conditions))


def size_band() -> Column:
    """Bin contracts by log2 of `employee_count`, using -1 for null or non-positive counts."""
    return coalesce(floor(log2("employee_count")), lit(-1))
