SELECT year(consent_date)::INT AS consent_year, weekofyear(consent_date)::INT AS consent_week,
       count(*) AS contracts
FROM existing_contracts
WHERE service_version = '2.0'
GROUP BY ALL
