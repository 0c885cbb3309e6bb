WITH accounts AS (
    SELECT partner_id, partner.name AS employer, count(*) AS contracts,
           count(*) FILTER (service_version = '2.0') AS converted,
           count(*) FILTER (consent_option = 'opt-out') AS opted_out,
           sum(employee_count)::BIGINT AS employees
    FROM running_contracts
    JOIN partner ON partner.id = partner_id
    GROUP BY ALL
),
bookings AS (
    SELECT l.*, partner_id, count(config_id) OVER (PARTITION BY partner_id, config_id) AS alike
    FROM countable_leases l
    JOIN running_contracts c ON c.id = contract_id
)
SELECT accounts.*, count(id) AS leases, count(config_id) AS with_service,
       if(employees > 0, 100 * leases / employees, NULL) AS leases_per_hundred,
       max(create_date) AS last_lease_at,
       first(config_id ORDER BY alike DESC, config_id) AS top_config_id
FROM accounts
LEFT JOIN bookings USING (partner_id)
GROUP BY partner_id, employer, contracts, converted, opted_out, employees
