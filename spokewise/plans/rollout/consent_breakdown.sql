SELECT grouping(consent_option, consent_status, service_version)::INT AS rolled_up,
       consent_option, consent_status, service_version,
       count(*) AS contracts,
       sum(employee_count)::BIGINT AS employees,
       count(*) / (SELECT count(*) FROM existing_contracts) AS contract_share
FROM existing_contracts
GROUP BY CUBE (consent_option, consent_status, service_version)
HAVING count(*) > 0
