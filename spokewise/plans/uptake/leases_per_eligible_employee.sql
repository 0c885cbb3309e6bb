WITH months AS (
    SELECT start_month, count(*) AS leases
    FROM new_leases
    WHERE contract_id IN (SELECT id FROM running_contracts)
      AND start_date IS NOT NULL AND NOT is_old_package
    GROUP BY ALL
)
SELECT start_month, leases, coalesce(sum(employee_count), 0)::BIGINT AS eligible_employees,
       if(eligible_employees > 0, 1000 * leases / eligible_employees, NULL) AS leases_per_thousand
FROM months
LEFT JOIN running_contracts
       ON service_version = '2.0' AND coalesce(consent_date, sign_date) <= last_day(start_month)
GROUP BY start_month, leases
