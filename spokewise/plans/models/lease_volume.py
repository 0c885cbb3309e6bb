"""Forecast monthly lease volume per contract."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    months_between,
    posexplode,
)

from spokewise.functions.dates import start_of_day, month_number
from spokewise.functions.labels import size_band
from spokewise.functions.measures import (
    safe_ratio,
    row_count,
    sum_or_zero,
    conditional_counts,
)
from spokewise.functions.predicates import holds, is_ordinary, is_running
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.tables import Source, Tables

_PEER_KEYS = ["size_band", "is_running"]

# Shape of the gamma prior: beyond this many leases, a contract's history outweighs the peer rate.
_PRIOR_LEASES = 2.0

# Exposure floor, so that a few leases in a contract's first days do not inflate the annual rate.
_MIN_EXPOSURE = 0.25


def lease_volume_forecast(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    first_month: date = date(2026, 6, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast each contract's new leases for `months` months, alongside the actual counts.

    Only leases created before `first_month` are used for training. Each monthly total is the same
    month of the prior year times year-over-year growth. It is allocated in proportion to each
    contract's annual rate: its leases in the trailing twelve months, adjusted for exposure since
    signing and, when data is sparse, shrunk towards the rate of contracts with the same size band
    and state (a gamma-Poisson model).
    """
    if first_month.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "A forecast starts on the first of a month and covers 1 to 12 months"
        )
    tables = Tables(spark, source)
    start = lit(first_month)
    create_date = col("create_date")
    leases = tables.leases.where(
        is_ordinary()
        & (create_date >= start_of_day(add_months(start, -24)))
        & (create_date < start_of_day(add_months(start, months)))
    ).withColumn("month", month_number(create_date) - month_number(start))
    monthly_counts = dict(
        leases.where(create_date < start_of_day(start))
        .groupBy("month")
        .count()
        .collect()
    )
    history = [monthly_counts.get(-lag, 0) for lag in range(1, 25)]

    contracts = materialize(
        _lease_counts_by_contract(tables, leases, rules, start, months, history)
    )
    peer_groups = _peer_group_rates(contracts, start, months, history)
    peer_rate = col("peer_rate")
    expected_count = peer_rate * col("exposure")
    posterior_rate = (
        peer_rate * (col("recent") + _PRIOR_LEASES) / (expected_count + _PRIOR_LEASES)
    )
    return (
        contracts.join(broadcast(peer_groups), _PEER_KEYS)
        .select("*", posexplode("actual").alias("ahead", "actual_leases"))
        .select(
            "contract_id",
            add_months(start, "ahead").alias("forecast_month"),
            "actual_leases",
            (posterior_rate * get("month_factors", "ahead")).alias("expected_leases"),
        )
    )


def _lease_counts_by_contract(
    tables: Tables,
    leases: DataFrame,
    rules: Rules,
    start: Column,
    months: int,
    history: list[int],
) -> DataFrame:
    """Count leases per contract for the trailing year, each forecast month and its 12-month lag."""
    month = col("month")
    periods = {
        "recent": month.between(-12, -1),
        **{f"actual_{offset}": month == offset for offset in range(months)},
        **{f"year_ago_{offset}": month == offset - 12 for offset in range(months)},
    }
    return (
        tables.contracts.where(col("sign_date") < start)
        .join(
            leases.groupBy("contract_id").agg(*conditional_counts(periods)),
            "contract_id",
            "left",
        )
        .fillna(0, subset=list(periods))
        .select(
            "contract_id",
            "sign_date",
            size_band().alias("size_band"),
            holds(is_running(rules)).alias("is_running"),
            _exposure(start, history[:12]).alias("exposure"),
            "recent",
            array(*(f"actual_{offset}" for offset in range(months))).alias("actual"),
            *(f"year_ago_{offset}" for offset in range(months)),
        )
    )


def _exposure(start: Column, monthly_counts: Sequence[int]) -> Column:
    """Return the share of the trailing year's lease volume that came after the contract's signing."""
    total = sum(monthly_counts) or 1
    cumulative_shares = lit(
        [count / total for count in accumulate([0, *monthly_counts, 0])]
    )
    tenure_months = least(months_between(start, "sign_date"), lit(12))
    full_months = floor(tenure_months).cast("int")
    lower = get(cumulative_shares, full_months)
    upper = get(cumulative_shares, full_months + 1)
    return lower + (upper - lower) * (tenure_months - full_months)


def _peer_group_rates(
    contracts: DataFrame, start: Column, months: int, history: list[int]
) -> DataFrame:
    """Compute the annual rate and monthly scaling factors for each of at most 64 peer groups."""
    # Contracts signed during the forecast horizon get no forecast, so exclude their prior-year
    # counterparts from the baseline too.
    in_baseline = col("sign_date") < add_months(start, -12)
    year_ago_cols = [f"year_ago_{offset}" for offset in range(months)]
    peer_groups = contracts.groupBy(*_PEER_KEYS).agg(
        row_count().alias("contracts"),
        (F.sum("recent") / greatest(F.sum("exposure"), lit(_MIN_EXPOSURE))).alias(
            "peer_rate"
        ),
        *(sum_or_zero(name, where=in_baseline).alias(name) for name in year_ago_cols),
    )

    global_window = Window.partitionBy()
    total_rate = F.sum(col("peer_rate") * col("contracts")).over(global_window)
    growth = _yearly_growth(history)
    if growth is None:
        monthly_totals = [lit(history[0])] * months
    else:
        monthly_totals = [
            F.sum(name).over(global_window) * growth for name in year_ago_cols
        ]
    factors = [
        coalesce(safe_ratio(total, total_rate), lit(0.0)) for total in monthly_totals
    ]
    return peer_groups.select(
        *_PEER_KEYS, "peer_rate", array(*factors).alias("month_factors")
    )


def _yearly_growth(history: Sequence[int]) -> float | None:
    """Return the year-over-year growth factor, using only months with leases in the prior year.

    Return None if there are no such months. Seasonality cannot be estimated in that case, so the
    forecast carries the last month forward.
    """
    pairs = [
        (current, prior) for current, prior in zip(history[:12], history[12:]) if prior
    ]
    return (
        sum(current for current, _ in pairs) / sum(prior for _, prior in pairs)
        if pairs
        else None
    )
