WITH largest AS (
    FROM running_contracts
    WHERE partner_id IN (SELECT id FROM partner)
    QUALIFY row_number() OVER (ORDER BY employee_count DESC NULLS FIRST, id) <= 4000
)
SELECT service_version, count(employee_count) AS contracts, sum(employee_count)::BIGINT AS employees
FROM largest
GROUP BY ALL
