SELECT sum(employee_count)::BIGINT AS total_employees
FROM contract
