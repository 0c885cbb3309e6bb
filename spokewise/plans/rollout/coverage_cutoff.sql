SELECT row_number() OVER by_size AS contracts_needed,
       employee_count AS smallest_count,
       (sum(employee_count) OVER by_size)::BIGINT AS covered_employees,
       (sum(employee_count) OVER ())::BIGINT AS total_employees,
       covered_employees / nullif(total_employees, 0) AS covered_share
FROM contract
WHERE employee_count IS NOT NULL
WINDOW by_size AS (ORDER BY employee_count DESC, id)
QUALIFY total_employees > 0 AND covered_employees * 100 >= total_employees * 70
ORDER BY contracts_needed
LIMIT 1
