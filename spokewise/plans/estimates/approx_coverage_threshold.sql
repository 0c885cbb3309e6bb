WITH curve AS (
    SELECT service_version, employee_count,
           sum(employee_count) OVER (PARTITION BY service_version ORDER BY employee_count DESC)
               AS covered,
           sum(employee_count) OVER (PARTITION BY service_version) AS total
    FROM running_contracts
    WHERE service_version IN ('1.0', '2.0') AND employee_count > 0
)
SELECT service_version, target_percent, total::BIGINT AS total_employees,
       max(employee_count) AS threshold
FROM curve, unnest([50, 70, 90]) AS targets(target_percent)
WHERE covered * 100 >= total * target_percent
GROUP BY ALL
