SELECT year(consent_date)::INT AS consent_year, weekofyear(consent_date)::INT AS consent_week,
       count(*) AS contracts, coalesce(sum(employee_count), 0)::BIGINT AS employees
FROM contract_now
WHERE sign_date < DATE '2025-06-25' AND service_version = '2.0'
GROUP BY ALL
