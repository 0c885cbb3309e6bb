SELECT id AS contract_id, employee_count,
       rank() OVER by_size AS size_rank,
       (sum(employee_count) OVER by_size)::BIGINT AS running_employees,
       (sum(if(service_version = '2.0', employee_count, 0)) OVER by_size)::BIGINT
           AS running_converted,
       running_employees / (SELECT sum(employee_count) FROM contract HAVING sum(employee_count) > 0)
           AS running_share
FROM contract
WHERE employee_count IS NOT NULL
WINDOW by_size AS (ORDER BY employee_count DESC)
