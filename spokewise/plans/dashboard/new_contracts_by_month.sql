SELECT date_trunc('month', sign_date)::DATE AS sign_month,
       count(*) AS new_contracts,
       sum(employee_count)::BIGINT AS new_employees
FROM running_contracts
WHERE service_version = '2.0' AND sign_date >= DATE '2025-06-25'
GROUP BY ALL
