SELECT (SELECT count(*) FROM existing_contracts WHERE consent_option = 'opt-out')
           AS opt_out_contracts,
       count(*) - count(config_id) AS leases_without_service,
       (SELECT sum(employee_count)::BIGINT FROM contract) AS total_employees
FROM lease_terms
WHERE service_version = '2.0' AND is_live AND create_date > consent_date
