SELECT partner_id, consent_option, partner.name AS employer
FROM existing_contracts
JOIN partner ON partner.id = partner_id
WHERE service_version = '2.0' AND consent_option IS NULL
