"""Registry of all jobs, keyed by CLI command name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokewise.plans.audit import (
    cases,
    feeds,
    lease_links,
    mismatches,
    quality,
    reconciliation,
)
from spokewise.plans.dashboard import (
    backfill,
    incremental,
    legacy,
    new,
    refresh,
    totals,
)
from spokewise.plans.employers import accounts, groups, origins
from spokewise.plans.estimates import effect, intervals, summaries
from spokewise.plans.models import (
    lease_volume,
    opt_out,
    package_choice,
    rollout_target,
    segments,
)
from spokewise.plans.rollout import consent, coverage, movements, old_packages
from spokewise.plans.uptake import cohorts, rates, shifts, volumes
from spokewise.plans.warehouse import contracts, facts, ingest, load
from spokewise.streaming import alerts, lease_counts, matches, switches, upserts

JOBS: dict[str, Callable[..., DataFrame]] = {
    # Dashboard datasets
    "legacy_conversion_dataset": legacy.publish_legacy_conversion_dataset,
    "legacy_conversion_dataset_by_period": legacy.publish_legacy_dataset_by_period,
    "legacy_leases_by_month": legacy.legacy_leases_by_month,
    "legacy_leases_by_month_foc": legacy.legacy_leases_by_month_foc,
    "legacy_package_split": legacy.legacy_package_split,
    "legacy_package_split_foc": legacy.legacy_package_split_foc,
    "new_conversion_dataset": new.publish_new_conversion_dataset,
    "new_conversion_dataset_aligned": new.publish_new_conversion_dataset_aligned,
    "new_conversion_dataset_by_period": new.new_conversion_dataset_by_period,
    "new_contracts_by_month": new.new_contracts_by_month,
    "eligible_employees_by_consent_month": new.eligible_employees_by_consent_month,
    "new_leases_by_month": new.new_leases_by_month,
    "new_leases_by_month_foc": new.new_leases_by_month_foc,
    "tier_split": new.tier_split,
    "tier_split_foc": new.tier_split_foc,
    "rollout_totals": totals.publish_rollout_totals,
    "opt_out_count": totals.opt_out_count,
    "eligible_without_service": totals.eligible_without_service,
    "total_eligible_employees": totals.total_eligible_employees,
    "leases_by_state": totals.leases_by_state,
    "consent_listing": totals.publish_consent_listing,
    "dashboard_refresh": refresh.refresh_dashboard,
    "dashboard_incremental_update": incremental.update_monthly_counts,
    "dashboard_backfill": backfill.backfill_dashboard,
    # Roll-out
    "undecided_contracts": consent.undecided_contracts,
    "conversions_by_iso_week": consent.conversions_by_iso_week,
    "consent_breakdown": consent.consent_breakdown,
    "rollout_progress_by_week": consent.rollout_progress_by_week,
    "top_employers_by_version": coverage.top_employers_by_version,
    "cumulative_employees_top_k": coverage.cumulative_employees_top_k,
    "coverage_cutoff": coverage.coverage_cutoff,
    "employee_coverage_curve": coverage.employee_coverage_curve,
    "conversion_target_list": coverage.conversion_target_list,
    "rollout_by_size_decile": coverage.rollout_by_size_decile,
    "coverage_movements": movements.coverage_movements,
    "package_split_all_versions": old_packages.package_split_all_versions,
    "package_count_by_creation": old_packages.package_count_by_creation,
    "package_count_by_month": old_packages.package_count_by_month,
    "legacy_package_runoff": old_packages.legacy_package_runoff,
    # Uptake
    "hybrid_period_bucket": volumes.hybrid_period_bucket,
    "leases_per_eligible_employee": volumes.leases_per_eligible_employee,
    "creation_start_matrix": volumes.creation_start_matrix,
    "service_uptake_rates": rates.service_uptake_rates,
    "tier_mix_trend": rates.tier_mix_trend,
    "consent_cohort_uptake": cohorts.consent_cohort_uptake,
    "uptake_before_after_conversion": cohorts.uptake_before_after_conversion,
    "time_to_first_lease": cohorts.time_to_first_lease,
    "package_migration_matrix": shifts.package_migration_matrix,
    "uptake_change_drivers": shifts.uptake_change_drivers,
    # Audits
    "legacy_package_on_new_contract": mismatches.legacy_package_on_new_contract,
    "legacy_package_cases": cases.store_legacy_package_cases,
    "change_types": mismatches.change_types,
    "package_mismatch_by_employer": mismatches.package_mismatch_by_employer,
    "legacy_package_lag_profile": mismatches.legacy_package_lag_profile,
    "lease_filter_waterfall": reconciliation.lease_filter_waterfall,
    "counting_rule_sensitivity": reconciliation.counting_rule_sensitivity,
    "duplicate_leases": lease_links.duplicate_leases,
    "duplicate_impact_by_month": lease_links.duplicate_impact_by_month,
    "lease_change_chains": lease_links.lease_change_chains,
    "source_quality_report": quality.publish_source_quality_report,
    "lease_validation": quality.validate_leases,
    "feed_lateness_report": feeds.feed_lateness_report,
    "lease_version_at_creation": feeds.lease_version_at_creation,
    "lease_state_transitions": feeds.lease_state_transitions,
    # Employers
    "employer_scorecard": accounts.employer_scorecard,
    "top_employers_per_month": accounts.top_employers_per_month,
    "main_employer_resolution": groups.main_employer_resolution,
    "employer_group_rollout": groups.employer_group_rollout,
    "new_employer_origin": origins.new_employer_origin,
    # Warehouse
    "source_table_load": load.load_source_tables,
    "contract_export_ingest": ingest.ingest_contract_export,
    "lease_fact_table": facts.store_lease_facts,
    "contract_upsert": contracts.upsert_contracts,
    "contract_history": contracts.store_contract_history,
    # Streams
    "stream_tier_split": lease_counts.stream_tier_split,
    "stream_rolling_bookings": lease_counts.stream_rolling_bookings,
    "stream_lease_upsert": upserts.stream_lease_upsert,
    "stream_conversions_by_week": upserts.stream_conversions_by_week,
    "stream_legacy_package_alerts": alerts.stream_legacy_package_alerts,
    "stream_consent_lease_match": matches.stream_consent_lease_match,
    "stream_version_switches": switches.stream_version_switches,
    # Estimates
    "approx_active_employers": summaries.approx_active_employers,
    "approx_lead_time_quantiles": summaries.approx_lead_time_quantiles,
    "approx_coverage_threshold": summaries.approx_coverage_threshold,
    "approx_heavy_contracts": summaries.approx_heavy_contracts,
    "uptake_rate_intervals": intervals.uptake_rate_intervals,
    "conversion_effect_on_uptake": effect.conversion_effect_on_uptake,
    # Models
    "opt_out_propensity": opt_out.opt_out_propensity,
    "package_choice_model": package_choice.package_choice_model,
    "lease_volume_forecast": lease_volume.lease_volume_forecast,
    "employer_segments": segments.employer_segments,
    "rollout_target_forecast": rollout_target.rollout_target_forecast,
}
