WITH sides AS (
    SELECT c.id AS contract_id, consent_date, (config_id IS NOT NULL)::INT AS booked,
           create_date > consent_date - 180 AND create_date <= consent_date AS is_before,
           create_date > consent_date AND create_date <= consent_date + 180 AS is_after
    FROM existing_contracts c
    LEFT JOIN countable_leases l ON l.contract_id = c.id
    WHERE service_version = '2.0' AND NOT is_mandatory AND consent_date IS NOT NULL
)
SELECT contract_id, consent_date,
       count(*) FILTER (is_before) AS leases_before,
       count(*) FILTER (is_after) AS leases_after,
       avg(booked) FILTER (is_before) AS uptake_before,
       avg(booked) FILTER (is_after) AS uptake_after,
       uptake_after - uptake_before AS uptake_change
FROM sides
GROUP BY contract_id, consent_date
