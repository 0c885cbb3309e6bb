SELECT start_month,
       count(*) FILTER (config_id = 1) AS inspection_foc,
       count(*) FILTER (config_id = 3) AS full_service_foc,
       count(*) FILTER (config_id IS NULL) AS no_service_foc
FROM legacy_leases
WHERE is_foc
GROUP BY ALL
