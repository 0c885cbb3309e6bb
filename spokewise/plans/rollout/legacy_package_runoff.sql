SELECT config_id, (date_trunc('month', start_date) + to_months(age::INT))::DATE AS report_month,
       count(*) AS running,
       count(*) FILTER (age = 0) AS starting,
       count(*) FILTER (age = 35) AS expiring,
       count(DISTINCT contract_id) AS contracts
FROM countable_leases, range(36) AS term(age)
WHERE config_id IN (1, 3) AND start_date IS NOT NULL
GROUP BY ALL
