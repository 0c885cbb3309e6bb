-- Each block's input is put on a numbered line of its month, and each line becomes a row.
WITH contract_input AS (
    SELECT 1 AS block, date_trunc('month', sign_date)::DATE AS report_month, employee_count
    FROM running_contracts
    WHERE service_version = '2.0' AND sign_date >= DATE '2025-06-25'
    UNION ALL
    SELECT 2, date_trunc('month', consent_date)::DATE, employee_count
    FROM running_contracts
    WHERE service_version = '2.0'
),
lease_input AS (
    SELECT block, start_month AS report_month, is_basic, is_comfort, is_unlimited,
           config_id IS NULL AS is_none
    FROM new_leases, unnest([3, 4, 5, 6]) AS blocks(block)
    WHERE (block IN (4, 6) OR NOT is_old_package) AND (block IN (3, 4) OR is_foc)
),
placed AS (
    SELECT *,
           CASE WHEN report_month IS NULL THEN block
                WHEN report_month IN (SELECT report_month FROM contract_input) THEN 0
                ELSE block // 5 END AS line
    FROM (FROM contract_input UNION ALL BY NAME FROM lease_input)
)
SELECT max(report_month) FILTER (block = 1) AS sign_month,
       nullif(count(*) FILTER (block = 1), 0) AS new_contracts,
       (sum(employee_count) FILTER (block = 1))::BIGINT AS new_employees,
       (sum(employee_count) FILTER (block = 2))::BIGINT AS consent_employees,
       nullif(count(*) FILTER (block = 3), 0) AS leases,
       nullif(count(*) FILTER (block = 5), 0) AS leases_foc,
       (sum(is_basic::INT) FILTER (block = 4))::BIGINT AS basic,
       (sum(is_comfort::INT) FILTER (block = 4))::BIGINT AS comfort,
       (sum(is_unlimited::INT) FILTER (block = 4))::BIGINT AS unlimited,
       (sum(is_none::INT) FILTER (block = 4))::BIGINT AS no_service,
       (sum(is_basic::INT) FILTER (block = 6))::BIGINT AS basic_foc,
       (sum(is_comfort::INT) FILTER (block = 6))::BIGINT AS comfort_foc,
       (sum(is_unlimited::INT) FILTER (block = 6))::BIGINT AS unlimited_foc,
       (sum(is_none::INT) FILTER (block = 6))::BIGINT AS no_service_foc
FROM placed
GROUP BY report_month, line
