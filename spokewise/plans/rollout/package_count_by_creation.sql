SELECT create_month, count(*) AS leases, config_id, config_name
FROM lease_terms
WHERE is_live AND is_ordinary AND is_old_package
  AND service_version = '1.0' AND start_date > DATE '2025-06-25'
GROUP BY create_date, create_month, config_id, config_name
