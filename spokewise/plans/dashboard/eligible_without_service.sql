SELECT count(*) - count(config_id) AS leases_without_service
FROM lease_terms
WHERE service_version = '2.0' AND is_live AND create_date > consent_date
