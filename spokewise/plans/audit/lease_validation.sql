SELECT l.id AS lease_id, contract_id,
       concat_ws(',',
           if(c.id IS NULL, 'no_contract', NULL),
           if(config_id IS NOT NULL AND p.id IS NULL, 'unknown_config', NULL),
           if(change_type_id IS NOT NULL AND t.id IS NULL, 'unknown_change_type', NULL),
           if(create_date IS NULL, 'no_create_date', NULL),
           if(start_date IS NULL AND state IN ('active', 'ending'), 'no_start_date', NULL),
           if(create_date < sign_date, 'before_signing', NULL)) AS reasons
FROM leasing l
LEFT JOIN contract c ON c.id = contract_id
LEFT JOIN config p ON p.id = config_id
LEFT JOIN change_type t ON t.id = change_type_id
WHERE reasons <> ''
