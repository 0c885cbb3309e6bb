WITH base AS (
    FROM running_contracts WHERE sign_date < DATE '2025-06-25'
),
conversions AS (
    SELECT date_trunc('week', coalesce(consent_date, DATE '2025-06-25'))::DATE AS week_start,
           count(*) AS contracts, sum(employee_count) AS employees
    FROM base
    WHERE service_version = '2.0'
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM conversions
)
SELECT week_start, coalesce(contracts, 0) AS converted,
       (sum(contracts) OVER to_date)::BIGINT AS converted_to_date,
       coalesce(sum(employees) OVER to_date, 0)::BIGINT AS employees_to_date,
       converted_to_date / (SELECT count(*) FROM base) AS contract_share,
       employees_to_date / (SELECT sum(employee_count) FROM base HAVING sum(employee_count) > 0)
           AS employee_share
FROM calendar
LEFT JOIN conversions USING (week_start)
WINDOW to_date AS (ORDER BY week_start)
