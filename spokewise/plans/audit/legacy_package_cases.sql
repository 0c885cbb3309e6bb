WITH leases AS (
    SELECT *, lead(changed_at, 1, TIMESTAMP 'infinity')
        OVER (PARTITION BY id ORDER BY changed_at, change_id) AS until
    FROM leasing_states
), contracts AS (
    SELECT *, lead(changed_at, 1, TIMESTAMP 'infinity')
        OVER (PARTITION BY id ORDER BY changed_at, change_id) AS until
    FROM contract_states
), moments AS (
    SELECT id AS lease_id, changed_at AS moment FROM leases
    UNION
    SELECT l.id, c.changed_at FROM leases l JOIN contracts c ON c.id = l.contract_id
    WHERE l.config_id IN (1, 3)
), looks AS (
    SELECT lease_id, moment, l.contract_id,
           CASE WHEN coalesce(l.op, 'delete') = 'delete' THEN 'deleted'
                WHEN coalesce(l.config_id NOT IN (1, 3), true) THEN 'rebooked'
                WHEN c.service_version = '1.0' THEN 'reverted'
                WHEN l.state IN ('active', 'ending') AND l.change_type_id IS NULL
                    AND c.service_version = '2.0' AND c.partner_id IN (SELECT id FROM partner)
                    AND l.create_date > coalesce(c.consent_date, DATE '2025-06-25')
                    AND l.create_date::DATE <> coalesce(c.consent_date, c.sign_date) THEN 'open'
                ELSE 'other' END AS status
    FROM moments
    LEFT JOIN leases l ON l.id = lease_id AND l.changed_at <= moment AND moment < l.until
    LEFT JOIN contracts c ON c.id = l.contract_id AND c.op <> 'delete'
        AND c.changed_at <= moment AND moment < c.until
), turns AS (
    FROM looks
    QUALIFY (status = 'open')
        <> lag(status = 'open', 1, false) OVER (PARTITION BY lease_id ORDER BY moment)
)
SELECT lease_id, ((row_number() OVER in_time + 1) // 2)::INTEGER AS case_no, contract_id,
       nullif(moment, TIMESTAMP '-infinity') AS opened_at,
       lead(moment) OVER in_time AS closed_at, lead(status, 1, 'open') OVER in_time AS outcome
FROM turns
WINDOW in_time AS (PARTITION BY lease_id ORDER BY moment)
QUALIFY status = 'open'
