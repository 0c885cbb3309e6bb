WITH signed AS (
    SELECT c.id, c.sign_date, c.partner_id, g.main_id,
           nullif(trim(lower(nfc_normalize(p.name)), ' '), '') AS name
    FROM main_employer_resolution g
    JOIN partner p ON p.id = g.partner_id
    JOIN contract c ON c.partner_id = p.id
), circles AS (
    SELECT id, sign_date, 1 AS closeness, partner_id::VARCHAR AS circle FROM signed
    UNION ALL SELECT id, sign_date, 2, main_id::VARCHAR FROM signed
    UNION ALL SELECT id, sign_date, 3, name FROM signed
), known AS (
    SELECT n.id, ['same_employer', 'same_group', 'same_name'][n.closeness] AS origin,
           e.id AS first_contract_id
    FROM circles n JOIN circles e USING (closeness, circle)
    WHERE e.sign_date < n.sign_date AND n.sign_date >= DATE '2025-06-25'
    QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY n.closeness, e.sign_date, e.id) = 1
)
SELECT c.id AS contract_id, sign_date, employee_count,
       if(p.id IS NULL, 'unknown', coalesce(k.origin, 'new')) AS origin, first_contract_id
FROM running_contracts c
LEFT JOIN partner p ON p.id = c.partner_id
LEFT JOIN known k ON k.id = c.id
WHERE service_version = '2.0' AND sign_date >= DATE '2025-06-25'
