WITH entries AS (
    SELECT DISTINCT ON (id) id AS lease_id, contract_id, changed_at AS entered_at
    FROM leasing_feed
    WHERE op = 'insert'
    ORDER BY changed_at, change_id
),
versions AS (
    SELECT DISTINCT ON (id, changed_at)
           id, changed_at, if(op = 'delete', NULL, service_version) AS service_version
    FROM contract_states
    ORDER BY change_id DESC
)
SELECT entries.*, v.service_version AS version_then, n.service_version AS version_now,
       version_then IS DISTINCT FROM version_now AS differs
FROM entries
ASOF LEFT JOIN versions v ON contract_id = v.id AND entered_at >= v.changed_at
LEFT JOIN contract_now n ON n.id = contract_id
