SELECT DISTINCT change_id, f.id AS lease_id, contract_id, config_id, changed_at,
       partner.name AS employer,
       (create_date::DATE - coalesce(consent_date, sign_date))::INT AS days_since_service_start
FROM leasing_feed f
JOIN contract c ON c.id = contract_id
JOIN partner ON partner.id = partner_id
WHERE op <> 'delete' AND state IN ('active', 'ending') AND change_type_id IS NULL
  AND config_id IN (1, 3) AND service_version = '2.0' AND days_since_service_start <> 0
  AND create_date > coalesce(consent_date, DATE '2025-06-25')
