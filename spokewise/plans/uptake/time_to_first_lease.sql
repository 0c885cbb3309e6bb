WITH waits AS (
    SELECT min(create_date)::DATE AS first_day,
           (coalesce(first_day, DATE '2026-09-17') - consent_date)::INT AS wait_days
    FROM contract c
    LEFT JOIN countable_leases l
           ON l.contract_id = c.id AND create_date > consent_date
          AND create_date < DATE '2026-09-18'
    WHERE service_version = '2.0' AND consent_date <= DATE '2026-09-17'
    GROUP BY c.id, consent_date
),
steps AS (
    SELECT wait_days,
           (SELECT count(*) FROM waits longer WHERE longer.wait_days >= waits.wait_days) AS at_risk,
           count(first_day) AS first_leases,
           count(*) - count(first_day) AS censored
    FROM waits
    GROUP BY wait_days
)
SELECT *, product(1 - first_leases / at_risk) OVER (ORDER BY wait_days) AS waiting_share
FROM steps
