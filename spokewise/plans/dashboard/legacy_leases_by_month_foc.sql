SELECT start_month, count(*) FILTER (is_old_package OR config_id IS NULL) AS leases_foc
FROM legacy_leases
WHERE is_foc
GROUP BY ALL
