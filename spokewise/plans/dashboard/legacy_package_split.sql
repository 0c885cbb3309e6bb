SELECT start_month,
       count(*) FILTER (config_id = 1) AS inspection,
       count(*) FILTER (config_id = 3) AS full_service,
       count(*) FILTER (config_id IS NULL) AS no_service
FROM legacy_leases
GROUP BY ALL
