WITH results AS (
    SELECT unnest([
        ('leasing_no_contract', NOT EXISTS (FROM contract c WHERE c.id = contract_id)),
        ('leasing_unknown_config',
         config_id IS NOT NULL AND config_id NOT IN (SELECT id FROM config)),
        ('leasing_unknown_change_type',
         change_type_id IS NOT NULL AND change_type_id NOT IN (SELECT id FROM change_type)),
        ('leasing_missing_date', create_date IS NULL OR start_date IS NULL)
    ]) AS result
    FROM leasing
    UNION ALL
    SELECT unnest([
        ('contract_no_partner', NOT EXISTS (FROM partner p WHERE p.id = partner_id)),
        ('contract_bad_version', (service_version IN ('1.0', '2.0')) IS NOT TRUE),
        ('contract_bad_employees', employee_count IS NULL OR employee_count < 0),
        ('contract_consent_before_sign', consent_date < sign_date),
        ('contract_opt_out_on_new', consent_option = 'opt-out' AND service_version = '2.0')
    ])
    FROM contract
    UNION ALL
    SELECT ('config_unclear_tier',
            id NOT IN (1, 3)
            AND contains(name, 'Tier Basic')::INT + contains(name, 'Tier Comfort')::INT
                + contains(name, 'Tier Unlimited')::INT IS DISTINCT FROM 1)
    FROM config
)
SELECT rule_name, count(result[1]) AS checked, count(*) FILTER (result[2]) AS failed
FROM unnest([
    'leasing_no_contract', 'leasing_unknown_config', 'leasing_unknown_change_type',
    'leasing_missing_date', 'contract_no_partner', 'contract_bad_version', 'contract_bad_employees',
    'contract_consent_before_sign', 'contract_opt_out_on_new', 'config_unclear_tier'
]) AS rule_names(rule_name)
LEFT JOIN results ON result[1] = rule_name
GROUP BY ALL
