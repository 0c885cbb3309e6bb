SELECT date_trunc('week', create_date)::DATE - days_back AS period_start, service_version,
       count(*) AS leases, count(config_id) AS with_service, with_service / leases AS uptake_rate
FROM counted_leases, unnest([0, 7, 14, 21]) AS periods(days_back)
WHERE service_version IN ('1.0', '2.0')
GROUP BY period_start, service_version
