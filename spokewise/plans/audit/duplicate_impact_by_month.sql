WITH published AS (
    FROM legacy_leases WHERE is_old_package OR config_id IS NULL
    UNION ALL
    FROM new_leases WHERE NOT is_old_package
)
SELECT service_version, start_month, count(*) AS leases,
       count(*) FILTER (id IN (SELECT lease_id FROM duplicate_leases WHERE double_counted))
           AS double_entries,
       double_entries / leases AS double_share
FROM published
GROUP BY service_version, start_month
