"""The monthly dataset for the legacy service version and its metric groups.

All metrics count the live, ordinary leases on legacy contracts that were created since the
contract's consent date and start after the cutover. Columns ending in `_foc` cover only free-choice
contracts, where the employee chooses the package.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession

from spokewise.functions.dates import reporting_period, start_month
from spokewise.functions.measures import conditional_counts
from spokewise.functions.packages import is_legacy_compatible, legacy_split_conditions
from spokewise.functions.predicates import (
    is_free_choice,
    is_on_legacy_version,
    is_ordinary,
    starts_after_cutover,
)
from spokewise.plans.dashboard.lease_base import WEIGHT_COLUMN, dashboard_leases
from spokewise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from spokewise.sources.spreadsheet import publish_csv_file
from spokewise.sources.tables import Source, Tables


def _filter_counted_leases(leases: DataFrame, rules: Rules) -> DataFrame:
    return leases.where(
        is_on_legacy_version(rules) & is_ordinary() & starts_after_cutover(rules)
    )


def _group_by_month(leases: DataFrame, rules: Rules) -> GroupedData:
    return _filter_counted_leases(leases, rules).groupBy(start_month())


def _total_condition(rules: Rules) -> dict[str, Column]:
    return {"leases": is_legacy_compatible(rules)}


def legacy_leases_by_month(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count legacy-version leases with a legacy package or no package, per start month."""
    leases = dashboard_leases(Tables(spark, source), rules)
    return _group_by_month(leases, rules).agg(
        *conditional_counts(_total_condition(rules))
    )


def legacy_leases_by_month_foc(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count free-choice legacy-version leases with a legacy package or no package, per start month."""
    leases = dashboard_leases(Tables(spark, source), rules).where(is_free_choice())
    return _group_by_month(leases, rules).agg(
        *conditional_counts(_total_condition(rules), suffix="_foc")
    )


def legacy_package_split(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count legacy-version leases with inspection, full service or no package, per start month."""
    leases = dashboard_leases(Tables(spark, source), rules)
    return _group_by_month(leases, rules).agg(
        *conditional_counts(legacy_split_conditions(rules))
    )


def legacy_package_split_foc(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the legacy package split per start month for free-choice contracts."""
    leases = dashboard_leases(Tables(spark, source), rules).where(is_free_choice())
    return _group_by_month(leases, rules).agg(
        *conditional_counts(legacy_split_conditions(rules), suffix="_foc")
    )


def build_legacy_dataset(leases: DataFrame, rules: Rules) -> DataFrame:
    """Compute all four metric groups in one pass over the dashboard's `leases`.

    A month with no free-choice leases has nulls in the `_foc` columns. A month whose leases all
    have non-legacy packages has a row of zeros.
    """
    return _group_by_month(leases, rules).agg(*_all_metrics(rules))


def _all_metrics(rules: Rules) -> list[Column]:
    metrics = []
    for conditions in (_total_condition(rules), legacy_split_conditions(rules)):
        metrics += conditional_counts(conditions, weight=WEIGHT_COLUMN)
        metrics += conditional_counts(
            conditions, is_free_choice(), "_foc", WEIGHT_COLUMN
        )
    return metrics


def legacy_conversion_dataset(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly legacy lease totals and package split, overall and for free-choice contracts."""
    return build_legacy_dataset(dashboard_leases(Tables(spark, source), rules), rules)


def publish_legacy_conversion_dataset(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the legacy version's monthly lease totals and package split as a CSV file."""
    dataset = legacy_conversion_dataset(spark, source, rules)
    return publish_csv_file(dataset, output_dir, "legacy_conversion_dataset")


def legacy_conversion_dataset_by_period(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate legacy metrics by creation date: weekly in the month of `as_of`, otherwise monthly.

    Each week is labelled with its Monday, even if that falls in the previous month. Leases created
    in the previous month still count towards that month.
    """
    leases = _filter_counted_leases(
        dashboard_leases(Tables(spark, source), rules), rules
    )
    return leases.groupBy(*reporting_period("create_date", as_of)).agg(
        *_all_metrics(rules)
    )


def publish_legacy_dataset_by_period(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the legacy dataset as a CSV file, with weekly rows for the month of `as_of`."""
    dataset = legacy_conversion_dataset_by_period(spark, source, rules, as_of)
    return publish_csv_file(dataset, output_dir, "legacy_conversion_dataset_by_period")
