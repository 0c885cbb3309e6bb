SELECT l.id AS lease_id, contract_id, partner_id, partner.name AS employer, service_version,
       date_trunc('month', start_date)::DATE AS start_month,
       CASE WHEN config_id IS NULL THEN 'none'
            WHEN config_id = 1 THEN 'inspection'
            WHEN config_id = 3 THEN 'full_service'
            WHEN contains(p.name, 'Tier Basic') THEN 'basic'
            WHEN contains(p.name, 'Tier Comfort') THEN 'comfort'
            WHEN contains(p.name, 'Tier Unlimited') THEN 'unlimited'
            ELSE 'other' END AS package,
       (state IN ('active', 'ending')) IS TRUE AS is_live,
       change_type_id IS NULL AS is_ordinary,
       is_mandatory IS FALSE AS is_foc,
       (c.id IS NOT NULL AND create_date > coalesce(consent_date, DATE '2025-06-25')) IS TRUE
           AS since_consent
FROM leasing l
LEFT JOIN contract c ON c.id = contract_id
LEFT JOIN partner ON partner.id = partner_id
LEFT JOIN config p ON p.id = config_id
