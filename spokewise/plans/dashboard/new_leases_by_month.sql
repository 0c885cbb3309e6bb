SELECT start_month, count(*) AS leases
FROM new_leases
WHERE NOT is_old_package
GROUP BY ALL
