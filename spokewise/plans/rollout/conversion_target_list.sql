WITH base AS (
    SELECT *, sum(employee_count) OVER () AS total,
           sum(if(service_version = '2.0', employee_count, 0)) OVER () AS converted
    FROM running_contracts
    WHERE employee_count > 0
)
SELECT base.id AS contract_id, row_number() OVER by_size AS priority,
       partner.name AS employer, employee_count,
       (converted + sum(employee_count) OVER by_size)::BIGINT AS covered_after,
       covered_after / total AS share_after
FROM base
LEFT JOIN partner ON partner.id = partner_id
WHERE service_version = '1.0' AND consent_option IS DISTINCT FROM 'opt-out'
WINDOW by_size AS (ORDER BY employee_count DESC, base.id)
QUALIFY (covered_after - employee_count) * 100 < total * 70
