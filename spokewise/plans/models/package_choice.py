"""Predict the package tier booked for new-version leases."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, isnotnull, lit

from spokewise.functions.dates import to_day, start_of_day
from spokewise.functions.labels import first_matching_label, size_band
from spokewise.functions.measures import sum_or_zero
from spokewise.functions.packages import TIERS, has_no_service, tier_conditions
from spokewise.functions.predicates import is_free_choice, is_on_new_version
from spokewise.operators.leases import get_counted_leases, with_package_names
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.tables import Source, Tables

_CHOICES = ("none", *TIERS)
_SHARE_COLUMNS = [f"p_{choice}" for choice in _CHOICES]
_PEER_KEYS = ["obligation", "size_band"]

# Booking weights decay exponentially because the package mix drifts towards the higher tiers.
_HALF_LIFE_DAYS = 120

# Prior strength: the parent group's shares carry the weight of this many bookings.
_PRIOR_BOOKINGS = 15


def package_choice_model(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    train_before: date = date(2026, 6, 1),
) -> DataFrame:
    """Predict the tier, or no service, of new-version leases created on or after `train_before`.

    The model smooths historical booking shares over four levels: all contracts, service obligation,
    obligation and size band, and the lease's own contract. The more bookings a level has, the less
    it is shrunk towards its parent. `booked` is the actual choice.
    """
    tables = Tables(spark, source)
    contracts = tables.contracts.where(is_on_new_version(rules))
    is_before_cutoff = col("create_date") < start_of_day(lit(train_before))
    label = first_matching_label({"none": has_no_service(), **tier_conditions(rules)})

    def label_leases(leases: DataFrame) -> DataFrame:
        with_packages = with_package_names(leases, tables)
        return with_packages.withColumn("booked", label).where(isnotnull("booked"))

    train_df = label_leases(
        get_counted_leases(tables.leases.where(is_before_cutoff), contracts, rules)
    )
    shares = _shares_by_contract(
        _recency_weighted_bookings(train_df, contracts, train_before)
    )
    predictions = label_leases(
        get_counted_leases(tables.leases.where(~is_before_cutoff), shares, rules)
    )
    return predictions.select("lease_id", "booked", *_SHARE_COLUMNS)


def _recency_weighted_bookings(
    leases: DataFrame, contracts: DataFrame, as_of: date
) -> DataFrame:
    """Sum recency-weighted bookings per contract and choice, including contracts with none."""
    age_days = datediff(lit(as_of), to_day("create_date"))
    obligation = first_matching_label(
        {"mandatory": col("is_mandatory"), "free": is_free_choice()}, "?"
    )
    return (
        leases.withColumn("weight", 0.5 ** (age_days / _HALF_LIFE_DAYS))
        .unionByName(contracts, allowMissingColumns=True)
        .withColumns({"obligation": obligation, "size_band": size_band()})
        .groupBy("contract_id", "consent_date", *_PEER_KEYS)
        .agg(
            *(
                sum_or_zero("weight", col("booked") == name).alias(name)
                for name in _CHOICES
            )
        )
    )


def _shares_by_contract(bookings: DataFrame) -> DataFrame:
    bookings = materialize(bookings)
    booking_counts = [col(name) for name in _CHOICES]

    # At most 3 obligations x 32 size bands, which bounds the size of the windows and the broadcast.
    peer_groups = (
        bookings.groupBy(*_PEER_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _CHOICES))
        .withColumns(dict.fromkeys(_SHARE_COLUMNS, lit(1 / len(_CHOICES))))
    )
    for window in (Window.partitionBy(), Window.partitionBy("obligation")):
        peer_groups = _update_shares(
            peer_groups, [F.sum(name).over(window) for name in _CHOICES]
        )
    peer_groups = _update_shares(peer_groups, booking_counts).select(
        *_PEER_KEYS, *_SHARE_COLUMNS
    )

    contracts = bookings.join(broadcast(peer_groups), _PEER_KEYS)
    return _update_shares(contracts, booking_counts).select(
        "contract_id", "consent_date", *_SHARE_COLUMNS
    )


def _update_shares(df: DataFrame, booking_counts: list[Column]) -> DataFrame:
    """Replace the prior shares in `df` with their posterior means given `booking_counts`."""
    total = reduce(add, booking_counts) + _PRIOR_BOOKINGS
    return df.withColumns(
        {
            share_col: (count + col(share_col) * _PRIOR_BOOKINGS) / total
            for share_col, count in zip(_SHARE_COLUMNS, booking_counts)
        }
    )
