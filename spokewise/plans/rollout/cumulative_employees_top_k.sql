SELECT (sum(employee_count) OVER by_size)::BIGINT AS running_employees
FROM contract
WINDOW by_size AS (ORDER BY employee_count DESC NULLS FIRST)
QUALIFY row_number() OVER by_size <= 4000
