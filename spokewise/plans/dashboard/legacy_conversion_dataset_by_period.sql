WITH periods AS (
    SELECT *, if(create_month = DATE '2026-09-01', 'week', 'month') AS grain,
           date_trunc(grain, create_date)::DATE AS period_start
    FROM legacy_leases
), splits AS (
    SELECT period_start, grain, is_foc,
           count(*) FILTER (config_id = 1) AS inspection,
           count(*) FILTER (config_id = 3) AS full_service,
           count(*) FILTER (config_id IS NULL) AS no_service,
           inspection + full_service + no_service AS leases
    FROM periods
    GROUP BY period_start, grain, ROLLUP (is_foc)
)
SELECT a.period_start, a.grain, a.leases, f.leases AS leases_foc,
       a.inspection, a.full_service, a.no_service,
       f.inspection AS inspection_foc, f.full_service AS full_service_foc,
       f.no_service AS no_service_foc
FROM splits a
LEFT JOIN splits f ON f.period_start = a.period_start AND f.is_foc
WHERE a.is_foc IS NULL
