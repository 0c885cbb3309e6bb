SELECT start_month, count(*) AS leases_foc
FROM new_leases
WHERE is_foc AND NOT is_old_package
GROUP BY ALL
