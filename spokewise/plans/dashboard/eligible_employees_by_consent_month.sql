SELECT date_trunc('month', consent_date)::DATE AS consent_month,
       sum(employee_count)::BIGINT AS consent_employees
FROM running_contracts
WHERE service_version = '2.0'
GROUP BY ALL
