-- Views that every other .sql file may use. All files spell out the default rules.
running_contracts AS (
    FROM contract WHERE state_id IN (5, 7, 8, 12, 13, 14, 16)
),
existing_contracts AS (
    FROM contract WHERE sign_date < DATE '2025-06-25'
),
countable_leases AS (
    FROM leasing WHERE state IN ('active', 'ending') AND change_type_id IS NULL
),
-- Every lease that has a contract, with that contract's terms and its package name.
lease_terms AS (
    SELECT l.*, c.* EXCLUDE (id), p.name AS config_name,
           date_trunc('month', start_date)::DATE AS start_month,
           date_trunc('month', create_date)::DATE AS create_month,
           coalesce(consent_date, sign_date) AS service_start,
           state IN ('active', 'ending') AS is_live,
           change_type_id IS NULL AS is_ordinary,
           create_date > coalesce(consent_date, DATE '2025-06-25') AS since_consent,
           coalesce(config_id IN (1, 3), false) AS is_old_package,
           coalesce(NOT is_mandatory, false) AS is_foc,
           coalesce(contains(p.name, 'Tier Basic'), false) AS is_basic,
           coalesce(contains(p.name, 'Tier Comfort'), false) AS is_comfort,
           coalesce(contains(p.name, 'Tier Unlimited'), false) AS is_unlimited
    FROM leasing l
    JOIN contract c ON c.id = l.contract_id
    LEFT JOIN config p ON p.id = l.config_id
),
counted_leases AS (
    FROM lease_terms WHERE is_live AND is_ordinary AND since_consent
),
legacy_leases AS (
    FROM counted_leases WHERE service_version = '1.0' AND start_date > DATE '2025-06-25'
),
new_leases AS (
    FROM counted_leases WHERE service_version = '2.0'
),
-- Every state of a row: first that of the base table, then one per change.
contract_states AS (
    SELECT *, 'base' AS op, TIMESTAMP '-infinity' AS changed_at, 0 AS change_id FROM contract
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) FROM contract_feed
),
leasing_states AS (
    SELECT *, 'base' AS op, TIMESTAMP '-infinity' AS changed_at, 0 AS change_id FROM leasing
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) FROM leasing_feed
),
contract_now AS (
    SELECT * EXCLUDE (op, changed_at, change_id) FROM contract_states
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'delete'
),
leasing_now AS (
    SELECT * EXCLUDE (op, changed_at, change_id) FROM leasing_states
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'delete'
)
