SELECT service_version, create_month, start_month, count(*) AS leases,
       count(*) / sum(count(*)) OVER (PARTITION BY service_version, create_month) AS share,
       avg(start_date - create_date::DATE) AS mean_lead_days
FROM counted_leases
WHERE service_version IN ('1.0', '2.0')
GROUP BY service_version, create_month, start_month
