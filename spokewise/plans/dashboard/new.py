"""The monthly dataset for the new service version and its six metric groups.

Two groups aggregate running contracts, by signing month and by consent month. Four count the live,
ordinary leases created since their contract's consent date, by start month. Columns ending in
`_foc` cover only free-choice contracts, where the employee chooses the package.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from spokewise.functions.dates import (
    to_day,
    trunc_to_month,
    reporting_period,
    start_month,
)
from spokewise.functions.measures import count_or_null, row_count, conditional_counts
from spokewise.functions.packages import TIERS, is_new_compatible, tier_split_conditions
from spokewise.functions.predicates import (
    is_existing,
    is_free_choice,
    is_on_new_version,
    is_ordinary,
    is_running,
)
from spokewise.operators.leases import get_new_version_leases, with_package_names
from spokewise.plans.dashboard.lease_base import WEIGHT_COLUMN, dashboard_leases
from spokewise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from spokewise.sources.spreadsheet import publish_csv_file
from spokewise.sources.tables import Source, Tables

_SPLIT_COLUMNS = (*TIERS, "no_service")

# Output columns per metric group, keyed by a metric that is null exactly when the group has no input.
_METRIC_GROUPS = {
    "new_contracts": ("new_contracts", "new_employees"),
    "consents": ("consent_employees",),
    "leases": ("leases",),
    "leases_foc": ("leases_foc",),
    "no_service": _SPLIT_COLUMNS,
    "no_service_foc": tuple(f"{name}_foc" for name in _SPLIT_COLUMNS),
}


def _running_contracts(tables: Tables, rules: Rules) -> DataFrame:
    return tables.contracts.where(is_on_new_version(rules) & is_running(rules))


def _leases_with_package_names(tables: Tables, rules: Rules) -> DataFrame:
    return with_package_names(
        get_new_version_leases(tables, rules, "is_mandatory"), tables
    )


def new_contracts_by_month(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new-version contracts signed since the cutover and their employees, per signing month."""
    return (
        _running_contracts(Tables(spark, source), rules)
        .where(~is_existing(rules))
        .groupBy(trunc_to_month("sign_date").alias("sign_month"))
        .agg(
            row_count().alias("new_contracts"),
            F.sum("employee_count").alias("new_employees"),
        )
    )


def eligible_employees_by_consent_month(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count employees who became eligible for the new version, by their employer's consent month."""
    return (
        _running_contracts(Tables(spark, source), rules)
        .groupBy(trunc_to_month("consent_date").alias("consent_month"))
        .agg(F.sum("employee_count").alias("consent_employees"))
    )


def new_leases_by_month(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new-version leases without a legacy package, per start month."""
    leases = get_new_version_leases(Tables(spark, source), rules).where(
        is_new_compatible(rules)
    )
    return leases.groupBy(start_month()).agg(row_count().alias("leases"))


def new_leases_by_month_foc(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count free-choice new-version leases without a legacy package, per start month."""
    return (
        get_new_version_leases(Tables(spark, source), rules, "is_mandatory")
        .where(is_new_compatible(rules) & is_free_choice())
        .groupBy(start_month())
        .agg(row_count().alias("leases_foc"))
    )


def tier_split(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new-version leases in each tier or without a package, per start month."""
    leases = _leases_with_package_names(Tables(spark, source), rules)
    return leases.groupBy(start_month()).agg(
        *conditional_counts(tier_split_conditions(rules))
    )


def tier_split_foc(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the new version's tier split per start month for free-choice contracts."""
    leases = _leases_with_package_names(Tables(spark, source), rules).where(
        is_free_choice()
    )
    return leases.groupBy(start_month()).agg(
        *conditional_counts(tier_split_conditions(rules), suffix="_foc")
    )


def _aggregate_metrics(
    leases: DataFrame,
    tables: Tables,
    rules: Rules,
    lease_date_column: str,
    *period_keys: Column,
) -> DataFrame:
    """Compute all six metric groups in one aggregation, bucketing contract and lease events by `day`."""
    is_signing, is_consent, is_lease = (
        col("event") == name
        for name in ("sign_date", "consent_date", lease_date_column)
    )
    contract_events = (
        _running_contracts(tables, rules)
        .unpivot("employee_count", ["sign_date", "consent_date"], "event", "day")
        .where(is_consent | (col("day") >= rules.cutover))
    )
    lease_events = (
        with_package_names(
            leases.where(is_on_new_version(rules) & is_ordinary()), tables
        )
        .withColumns(
            {"event": lit(lease_date_column), "day": to_day(lease_date_column)}
        )
        .select(
            "event", "day", "config_id", "config_name", "is_mandatory", WEIGHT_COLUMN
        )
    )

    employee_count = col("employee_count")
    is_free_choice_lease = is_lease & is_free_choice()
    compatible = is_new_compatible(rules)
    split_conditions = tier_split_conditions(rules)
    return (
        contract_events.unionByName(lease_events, allowMissingColumns=True)
        .groupBy(*period_keys)
        .agg(
            count_or_null(is_signing).alias("new_contracts"),
            F.sum(when(is_signing, employee_count)).alias("new_employees"),
            count_or_null(is_consent).alias("consents"),
            F.sum(when(is_consent, employee_count)).alias("consent_employees"),
            count_or_null(is_lease & compatible, WEIGHT_COLUMN).alias("leases"),
            count_or_null(is_free_choice_lease & compatible, WEIGHT_COLUMN).alias(
                "leases_foc"
            ),
            *conditional_counts(split_conditions, is_lease, weight=WEIGHT_COLUMN),
            *conditional_counts(
                split_conditions, is_free_choice_lease, "_foc", WEIGHT_COLUMN
            ),
        )
    )


def _aggregate_monthly_metrics(
    leases: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    return _aggregate_metrics(
        leases, tables, rules, "start_date", trunc_to_month("day").alias("report_month")
    )


def new_conversion_dataset_by_period(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate all new-version metrics: weekly in the month of `as_of`, otherwise monthly.

    Leases are grouped by creation date here, since most start on the first of a later month.
    """
    tables = Tables(spark, source)
    period_keys = reporting_period("day", as_of)
    leases = dashboard_leases(tables, rules)
    return _aggregate_metrics(leases, tables, rules, "create_date", *period_keys).drop(
        "consents"
    )


def new_conversion_dataset_aligned(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all six metric groups in one labelled row per month. Groups with no input are null."""
    tables = Tables(spark, source)
    return _aggregate_monthly_metrics(
        dashboard_leases(tables, rules), tables, rules
    ).drop("consents")


def build_new_dataset(leases: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    """Build the six metric groups in the row layout that existing dashboards depend on.

    `sign_month` is set only for months with signings. A month with signings or consents produces
    one row. Any other month produces one row for the overall metrics and one for the free-choice
    metrics. A null month produces one row per metric group.
    """
    has_contracts = coalesce("new_contracts", "consents").isNotNull()
    is_null_month = col("report_month").isNull()
    row_indices = {
        f"line_of_{group}": when(col(group).isNull(), None)
        .when(is_null_month, position)
        .when(has_contracts, 0)
        .otherwise(int(group.endswith("_foc")))
        for position, group in enumerate(_METRIC_GROUPS)
    }
    exploded_metrics = (
        _aggregate_monthly_metrics(leases, tables, rules)
        .withColumns(row_indices)
        .withColumn("line", explode(array_distinct(array(*row_indices))))
        .where(col("line").isNotNull())
    )

    columns = [when(col("new_contracts") > 0, col("report_month")).alias("sign_month")]
    for group, metric_names in _METRIC_GROUPS.items():
        is_target_row = col(f"line_of_{group}") == col("line")
        columns += [when(is_target_row, col(name)).alias(name) for name in metric_names]
    return exploded_metrics.select(*columns)


def new_conversion_dataset(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly new-version contract, employee, lease and tier counts; see `build_new_dataset`."""
    tables = Tables(spark, source)
    return build_new_dataset(dashboard_leases(tables, rules), tables, rules)


def publish_new_conversion_dataset(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly new-version contract, employee, lease and tier counts as a CSV file."""
    Tables(spark, source).check_ids("config")
    dataset = new_conversion_dataset(spark, source, rules)
    return publish_csv_file(dataset, output_dir, "new_conversion_dataset")


def publish_new_conversion_dataset_aligned(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the new version's monthly dataset, one labelled row per month, as a CSV file."""
    Tables(spark, source).check_ids("config")
    dataset = new_conversion_dataset_aligned(spark, source, rules)
    return publish_csv_file(dataset, output_dir, "new_conversion_dataset_aligned")
