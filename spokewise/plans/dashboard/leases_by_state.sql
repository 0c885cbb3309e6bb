SELECT state, count(*) AS leases
FROM new_leases
GROUP BY ALL
