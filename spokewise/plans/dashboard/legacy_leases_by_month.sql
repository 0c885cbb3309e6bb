SELECT start_month, count(*) FILTER (is_old_package OR config_id IS NULL) AS leases
FROM legacy_leases
GROUP BY ALL
