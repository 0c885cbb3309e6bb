-- The other datasets are available under their names.
SELECT 'legacy_conversion_dataset' AS dataset, count(*) AS row_count,
       coalesce(sum(leases), 0)::BIGINT AS control_total
FROM legacy_conversion_dataset
UNION ALL
SELECT 'new_conversion_dataset', count(*), coalesce(sum(leases), 0)::BIGINT
FROM new_conversion_dataset
UNION ALL
SELECT 'consent_listing', count(*), count(consent_date)
FROM consent_listing
UNION ALL
SELECT 'rollout_totals', count(*), coalesce(sum(total_employees), 0)::BIGINT
FROM rollout_totals
UNION ALL
SELECT 'conversions_by_iso_week', count(*), coalesce(sum(contracts), 0)::BIGINT
FROM conversions_by_iso_week
UNION ALL
SELECT 'leases_by_state', count(*), coalesce(sum(leases), 0)::BIGINT
FROM leases_by_state
