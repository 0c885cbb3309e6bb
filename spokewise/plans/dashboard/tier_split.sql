SELECT start_month,
       count(*) FILTER (is_basic) AS basic,
       count(*) FILTER (is_comfort) AS comfort,
       count(*) FILTER (is_unlimited) AS unlimited,
       count(*) FILTER (config_id IS NULL) AS no_service
FROM new_leases
GROUP BY ALL
