WITH splits AS (
    SELECT start_month, is_foc,
           count(*) FILTER (config_id = 1) AS inspection,
           count(*) FILTER (config_id = 3) AS full_service,
           count(*) FILTER (config_id IS NULL) AS no_service,
           inspection + full_service + no_service AS leases
    FROM legacy_leases
    GROUP BY start_month, ROLLUP (is_foc)
)
SELECT a.start_month, a.leases, f.leases AS leases_foc,
       a.inspection, a.full_service, a.no_service,
       f.inspection AS inspection_foc, f.full_service AS full_service_foc,
       f.no_service AS no_service_foc
FROM splits a
LEFT JOIN splits f ON f.start_month = a.start_month AND f.is_foc
WHERE a.is_foc IS NULL
