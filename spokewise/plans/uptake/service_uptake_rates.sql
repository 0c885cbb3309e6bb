WITH taken AS (
    FROM legacy_leases WHERE is_old_package OR config_id IS NULL
    UNION ALL
    FROM new_leases WHERE NOT is_old_package
)
SELECT service_version, start_month,
       count(*) AS leases,
       count(config_id) AS with_service,
       with_service / leases AS uptake_rate,
       count(*) FILTER (is_foc) AS leases_foc,
       count(config_id) FILTER (is_foc) AS with_service_foc,
       with_service_foc / nullif(leases_foc, 0) AS uptake_rate_foc
FROM taken
GROUP BY service_version, start_month
