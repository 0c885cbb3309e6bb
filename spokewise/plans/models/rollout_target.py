"""Forecast when the new version will reach its target share of eligible employees."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    date_add,
    exp,
    greatest,
    lag,
    lit,
    ln,
    sqrt,
    var_samp,
    when,
)

from spokewise.functions.dates import to_day
from spokewise.functions.labels import first_matching_label
from spokewise.functions.measures import ceil_percent_of, safe_ratio, sum_or_zero
from spokewise.functions.predicates import (
    has_employees,
    is_on_new_version,
    is_running,
    switch_day,
)
from spokewise.operators.changes import (
    explode_snapshots,
    build_weekly_states,
    first_snapshot_index,
)
from spokewise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables

# Z-score for a two-sided 90% interval.
_Z_SCORE = 1.645

# Round the drift so floating-point error from offsetting gains and losses is not read as growth.
_DRIFT_DIGITS = 15


def rollout_target_forecast(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = None,
    history_weeks: int = 26,
) -> DataFrame:
    """Forecast when new-version employee coverage reaches the target, with a 90% interval.

    Coverage is reconstructed for the `history_weeks` weeks up to `as_of`, which defaults to the
    latest date in the change feed. The model assumes each week closes a random fraction of the
    remaining gap (`weekly_rate` on average), so growth slows as adoption saturates. The prediction
    interval accounts for both variance between campaigns and estimation error in that average.

    Returns one row whose `status` is `reached`, `forecast`, or `stalled` (coverage is not growing).
    Dates are only set for `forecast`, and `latest_date` is null if a stall cannot be ruled out.
    Slow growth alone only yields a null date if that date would fall after the year 9999.
    """
    tables = Tables(spark, source)
    last_change_date = (
        tables["contract_feed"].agg(F.max(to_day("changed_at"))).first()[0]
    )
    as_of = as_of or last_change_date or DEFAULT_AS_OF
    max_known_date = max(as_of, last_change_date or as_of)
    coverage = _weekly_coverage(tables, rules, as_of, history_weeks, max_known_date)

    log_gap = ln(1 - safe_ratio("covered", "total"))
    is_latest_snapshot = col("look") == history_weeks
    stats = coverage.withColumn(
        "step", lag(log_gap).over(Window.orderBy("look")) - log_gap
    ).agg(
        sum_or_zero("total", where=is_latest_snapshot).alias("total_employees"),
        sum_or_zero("covered", where=is_latest_snapshot).alias("covered_employees"),
        F.round(avg("step"), _DRIFT_DIGITS).alias("drift"),
        var_samp("step").alias("variance"),
        count("step").alias("steps"),
    )

    target = ceil_percent_of(col("total_employees"), rules.target_percent)
    is_reached = (col("total_employees") > 0) & (col("covered_employees") >= target)
    is_growing = col("drift") > 0
    forecast_dates = {
        name: when(
            ~is_reached & is_growing & (weeks_to_target * 7 <= (date.max - as_of).days),
            date_add(lit(as_of), ceil(weeks_to_target * 7).cast("int")),
        )
        for name, weeks_to_target in _estimate_weeks_to_target(rules).items()
    }
    status_conditions = {"reached": is_reached, "forecast": is_growing}
    return (
        stats.withColumn(
            "covered_share", safe_ratio("covered_employees", "total_employees")
        )
        .withColumns(forecast_dates)
        .select(
            lit(as_of).alias("as_of"),
            lit(rules.target_percent).alias("target_percent"),
            "total_employees",
            "covered_employees",
            "covered_share",
            (1 - exp(-col("drift"))).alias("weekly_rate"),
            first_matching_label(status_conditions, otherwise="stalled").alias(
                "status"
            ),
            *forecast_dates,
        )
    )


def _weekly_coverage(
    tables: Tables, rules: Rules, as_of: date, history_weeks: int, max_known_date: date
) -> DataFrame:
    """Return `total` and `covered` employees per weekly snapshot, the last at the end of `as_of`.

    The change feed is the source of truth and includes reversals. Snapshots that predate it fall
    back to the sign and consent dates. A date after `max_known_date` is treated as a data entry
    error and assumed to precede all snapshots.
    """
    first_snapshot_date = as_of + timedelta(days=1, weeks=-history_weeks)
    contracts = tables["contract"].select(
        "id",
        "sign_date",
        "consent_date",
        "service_version",
        "state_id",
        "employee_count",
    )
    sign_idx, switch_idx = (
        first_snapshot_index(when(day <= max_known_date, day), first_snapshot_date)
        for day in (col("sign_date"), switch_day(rules))
    )
    return (
        build_weekly_states(
            contracts, tables["contract_feed"], first_snapshot_date, history_weeks + 1
        )
        .withColumn("since", greatest("since", sign_idx))
        .where(is_running(rules) & has_employees() & (col("since") < col("until")))
        .groupBy(
            "since",
            "until",
            when(is_on_new_version(rules), switch_idx).alias("converted"),
        )
        .agg(F.sum("employee_count").alias("employees"))
        .withColumn("look", explode_snapshots())
        .groupBy("look")
        .agg(
            F.sum("employees").alias("total"),
            sum_or_zero("employees", where=col("look") >= col("converted")).alias(
                "covered"
            ),
        )
    )


def _estimate_weeks_to_target(rules: Rules) -> dict[str, Column]:
    """Estimate weeks to target, modelling the log of the uncovered share as a random walk with drift.

    The bounds of the prediction interval are the two solutions for t of:
    (drift * t - gap)^2 = z^2 * variance * (t + t^2 / steps).
    """
    gap = ln(1 - col("covered_share")) - ln(lit(1 - rules.target_percent / 100))
    drift = col("drift")
    scaled_var = col("variance") * _Z_SCORE**2
    midpoint = drift * gap + scaled_var / 2
    half_width = sqrt(
        scaled_var * (drift * gap + scaled_var / 4 + safe_ratio(gap**2, "steps"))
    )
    return {
        "earliest_date": safe_ratio(gap**2, midpoint + half_width),
        "expected_date": safe_ratio(gap, drift),
        "latest_date": safe_ratio(gap**2, midpoint - half_width),
    }
