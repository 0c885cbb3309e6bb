SELECT date_trunc('month', start_date)::DATE AS start_month,
       count(*) FILTER (config_id = 1) AS inspection,
       count(*) FILTER (config_id = 3) AS full_service,
       count(*) FILTER (config_id IS NULL) AS no_service
FROM countable_leases
WHERE start_date > DATE '2025-06-25'
GROUP BY ALL
