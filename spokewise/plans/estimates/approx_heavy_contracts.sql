SELECT contract_id, count(*) AS estimated_leases, (sum(count(*)) OVER ())::BIGINT AS total_leases
FROM countable_leases
WHERE contract_id IS NOT NULL
GROUP BY contract_id
QUALIFY estimated_leases * 1000 >= total_leases
