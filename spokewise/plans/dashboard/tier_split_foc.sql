SELECT start_month,
       count(*) FILTER (is_basic) AS basic_foc,
       count(*) FILTER (is_comfort) AS comfort_foc,
       count(*) FILTER (is_unlimited) AS unlimited_foc,
       count(*) FILTER (config_id IS NULL) AS no_service_foc
FROM new_leases
WHERE is_foc
GROUP BY ALL
