-- Chains are walked forward from where they end. What is never reached hangs on a loop.
WITH RECURSIVE changed_leases AS (
    FROM leasing WHERE change_type_id IS NOT NULL
),
reached AS (
    SELECT c.id, previous.id AS origin_id, 1 AS steps
    FROM changed_leases c
    LEFT JOIN leasing previous ON previous.id = c.previous_id
    WHERE previous.change_type_id IS NULL
    UNION ALL
    SELECT c.id, origin_id, steps + 1
    FROM reached
    JOIN changed_leases c ON c.previous_id = reached.id
)
SELECT c.id AS lease_id,
       CASE WHEN steps IS NULL THEN 'loop' WHEN origin_id IS NULL THEN 'broken' ELSE 'found' END
           AS outcome,
       origin_id,
       if(outcome = 'found', steps, NULL) AS hops,
       o.start_date AS origin_start_date,
       if(outcome = 'found', c.config_id IS DISTINCT FROM o.config_id, NULL) AS package_changed,
       if(outcome = 'found', c.contract_id IS DISTINCT FROM o.contract_id, NULL) AS contract_changed
FROM changed_leases c
LEFT JOIN reached ON reached.id = c.id
LEFT JOIN leasing o ON o.id = origin_id
