SELECT date_trunc(grain, create_date)::DATE AS period_start, grain, count(*) AS leases
FROM (SELECT *, if(create_month = DATE '2026-09-01', 'week', 'month') AS grain FROM new_leases)
WHERE NOT is_old_package
GROUP BY ALL
