WITH ranked AS (
    SELECT *,
           1 + (row_number() OVER (ORDER BY employee_count DESC, id) - 1) * 10 // count(*) OVER ()
               AS tenth
    FROM running_contracts
    WHERE sign_date < DATE '2025-06-25' AND employee_count > 0
)
SELECT tenth::INT AS decile, count(*) AS contracts,
       min(employee_count) AS smallest, max(employee_count) AS largest,
       sum(employee_count)::BIGINT AS employees,
       count(*) FILTER (service_version = '2.0') AS converted,
       count(*) FILTER (consent_option = 'opt-out') AS opted_out,
       sum(if(service_version = '2.0', employee_count, 0)) / employees AS converted_employee_share
FROM ranked
GROUP BY tenth
