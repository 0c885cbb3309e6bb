WITH leases AS (
    SELECT 'before' AS moment, * FROM leasing
    UNION ALL BY NAME
    SELECT 'after' AS moment, * FROM leasing_now
),
contracts AS (
    SELECT 'before' AS moment, * FROM contract
    UNION ALL BY NAME
    SELECT 'after' AS moment, * FROM contract_now
)
SELECT service_version, date_trunc('month', start_date)::DATE AS start_month,
       nullif(count(*) FILTER (l.moment = 'before'), 0) AS leases_before,
       nullif(count(*) FILTER (l.moment = 'after'), 0) AS leases_after,
       CASE WHEN leases_before IS NULL THEN 'inserted'
            WHEN leases_after IS NULL THEN 'deleted'
            WHEN leases_before = leases_after THEN 'unchanged'
            ELSE 'updated' END AS action
FROM leases l
JOIN contracts c ON c.id = l.contract_id AND c.moment = l.moment
WHERE state IN ('active', 'ending') AND change_type_id IS NULL AND start_date IS NOT NULL
  AND create_date > coalesce(consent_date, DATE '2025-06-25')
  AND (service_version = '2.0' OR service_version = '1.0' AND start_date > DATE '2025-06-25')
GROUP BY service_version, start_month
