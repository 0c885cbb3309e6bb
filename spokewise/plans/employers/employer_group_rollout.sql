SELECT main_id, count(DISTINCT partner_id) AS partners, count(c.id) AS contracts,
       coalesce(sum(employee_count), 0)::BIGINT AS employees,
       coalesce(sum(employee_count) FILTER (service_version = '2.0'), 0)::BIGINT
           AS converted_employees,
       sum((SELECT count(*) FROM countable_leases WHERE contract_id = c.id))::BIGINT AS leases,
       count(DISTINCT service_version) FILTER (service_version IN ('1.0', '2.0')) = 2 AS is_mixed
FROM main_employer_resolution
LEFT JOIN running_contracts c USING (partner_id)
WHERE NOT in_loop
GROUP BY main_id
HAVING contracts > 0
