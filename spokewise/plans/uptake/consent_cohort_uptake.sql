WITH members AS (
    SELECT id AS contract_id, coalesce(consent_date, sign_date) AS service_start,
           date_trunc('month', service_start)::DATE AS cohort_month,
           count(*) OVER cohort AS cohort_contracts,
           coalesce(sum(employee_count) OVER cohort, 0)::BIGINT AS cohort_employees
    FROM running_contracts
    WHERE service_version = '2.0'
    WINDOW cohort AS (PARTITION BY cohort_month)
)
SELECT cohort_month, date_diff('month', cohort_month, create_date)::INT AS months_since,
       cohort_contracts, cohort_employees,
       count(*) AS leases,
       count(DISTINCT contract_id) AS active_contracts,
       (sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY months_since))::BIGINT
           AS leases_to_date,
       active_contracts / cohort_contracts AS active_share
FROM members
JOIN countable_leases USING (contract_id)
WHERE create_date > service_start
GROUP BY cohort_month, months_since, cohort_contracts, cohort_employees
