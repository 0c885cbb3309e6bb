WITH block_input AS (
    SELECT sign_date AS event_day, 1 AS new_contracts, employee_count AS new_employees
    FROM running_contracts
    WHERE service_version = '2.0' AND sign_date >= DATE '2025-06-25'
    UNION ALL BY NAME
    SELECT consent_date AS event_day, employee_count AS consent_employees
    FROM running_contracts
    WHERE service_version = '2.0'
    UNION ALL BY NAME
    SELECT start_date AS event_day, 1 AS leases, CASE WHEN is_foc THEN 1 END AS leases_foc
    FROM new_leases
    WHERE NOT is_old_package
    UNION ALL BY NAME
    SELECT start_date AS event_day, is_basic AS basic, is_comfort AS comfort,
           is_unlimited AS unlimited, config_id IS NULL AS no_service
    FROM new_leases
    UNION ALL BY NAME
    SELECT start_date AS event_day, is_basic AS basic_foc, is_comfort AS comfort_foc,
           is_unlimited AS unlimited_foc, config_id IS NULL AS no_service_foc
    FROM new_leases
    WHERE is_foc
)
SELECT date_trunc('month', event_day)::DATE AS report_month,
       sum(COLUMNS(* EXCLUDE (event_day))::BIGINT)::BIGINT
FROM block_input
GROUP BY report_month
