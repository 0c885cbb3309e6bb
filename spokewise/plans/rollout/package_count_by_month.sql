SELECT create_month, config_id, config_name, sum(leases)::BIGINT AS leases
FROM package_count_by_creation
GROUP BY ALL
