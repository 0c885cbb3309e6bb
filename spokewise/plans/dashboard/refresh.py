"""Rebuild all dashboard datasets and publish them as one release."""

from __future__ import annotations

import hashlib
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spokewise.functions.measures import row_count, sum_or_zero
from spokewise.plans.dashboard.lease_base import preaggregate_leases, dashboard_leases
from spokewise.plans.dashboard.legacy import build_legacy_dataset
from spokewise.plans.dashboard.new import build_new_dataset
from spokewise.plans.dashboard.totals import (
    consent_listing,
    count_leases_by_state,
    compute_headline_totals,
)
from spokewise.plans.rollout.consent import conversions_by_iso_week
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.session import run_concurrently
from spokewise.sources.spreadsheet import to_sorted_single_partition
from spokewise.sources.store import Snapshot, TableStore
from spokewise.sources.tables import Source, SourceError, Tables
from spokewise.version import VERSION

_INPUT_TABLES = ("contract", "leasing", "config")

# Maps each dataset to the aggregate function and column used to reconcile it after loading.
CONTROL_TOTALS = {
    "legacy_conversion_dataset": (sum_or_zero, "leases"),
    "new_conversion_dataset": (sum_or_zero, "leases"),
    "consent_listing": (count, "consent_date"),
    "rollout_totals": (sum_or_zero, "total_employees"),
    "conversions_by_iso_week": (sum_or_zero, "contracts"),
    "leases_by_state": (sum_or_zero, "leases"),
}


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild all dashboard datasets from a single source snapshot and return their manifest.

    The datasets and the manifest are committed atomically as CSV tables in one store, so readers
    see the previous release until the commit. A restarted run reuses completed outputs, unless the
    source, the rules or the version of this package have changed.
    """
    tables = Tables(spark, source)
    tables.check_schemas(*_INPUT_TABLES)
    pinned_source, fingerprint = _pin_source(tables)
    tables.check_ids("config")
    resume_key = hashlib.sha256(
        f"{fingerprint} {rules.to_json()} {VERSION}".encode()
    ).hexdigest()[:16]

    with TableStore(spark, output_dir).transaction() as release:
        publish = partial(release.replace, file_format="csv", resume_key=resume_key)

        def publish_lease_datasets() -> None:
            lease_base = preaggregate_leases(dashboard_leases(tables, rules), rules)
            publish("lease_base", lease_base, file_format="parquet")
            leases = release["lease_base"]
            datasets = {
                "legacy_conversion_dataset": build_legacy_dataset(leases, rules),
                "new_conversion_dataset": build_new_dataset(leases, tables, rules),
                "rollout_totals": compute_headline_totals(leases, tables, rules),
                "leases_by_state": count_leases_by_state(leases, rules),
            }
            writes = (
                partial(publish, name, to_sorted_single_partition(df))
                for name, df in datasets.items()
            )
            run_concurrently(spark, *writes)

        weekly_conversions = to_sorted_single_partition(
            conversions_by_iso_week(spark, pinned_source, rules)
        )
        run_concurrently(
            spark,
            publish_lease_datasets,
            partial(
                publish, "consent_listing", consent_listing(spark, pinned_source, rules)
            ),
            partial(publish, "conversions_by_iso_week", weekly_conversions),
        )
        publish("manifest", to_sorted_single_partition(_build_manifest(release)))
    release.publish_index()
    return release["manifest"]


def _pin_source(tables: Tables) -> tuple[Source, str]:
    """Pin the file listings of the input tables and return the tables with their fingerprint."""
    fingerprint = tables.fingerprint(*_INPUT_TABLES)
    pinned_source = {name: tables[name] for name in _INPUT_TABLES}
    if tables.fingerprint(*_INPUT_TABLES) != fingerprint:
        raise SourceError(
            "The source changed while its files were listed; run the refresh again"
        )
    return pinned_source, fingerprint


def _build_manifest(release: Snapshot) -> DataFrame:
    entries = [
        release[name].agg(
            lit(name).alias("dataset"),
            row_count().alias("row_count"),
            agg_func(column).alias("control_total"),
        )
        for name, (agg_func, column) in CONTROL_TOTALS.items()
    ]
    return reduce(DataFrame.unionByName, entries)
