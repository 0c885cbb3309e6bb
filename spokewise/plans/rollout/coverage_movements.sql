WITH standings AS (
    SELECT id, op, changed_at, change_id,
           (service_version = '2.0') IS TRUE AS is_new,
           (state_id IN (5, 7, 8, 12, 13, 14, 16)) IS TRUE AS runs,
           if(op <> 'delete' AND is_new AND runs AND employee_count > 0, employee_count, 0)::BIGINT
               AS covered
    FROM contract_states
),
moves AS (
    SELECT op, changed_at, covered - lag(covered, 1, 0) OVER in_order AS gain,
           CASE WHEN lag(op, 1, 'delete') OVER in_order = 'delete' THEN 'signed'
                WHEN op = 'delete' THEN 'deleted'
                WHEN is_new <> lag(is_new) OVER in_order THEN if(is_new, 'converted', 'reverted')
                WHEN runs <> lag(runs) OVER in_order THEN if(runs, 'started', 'ended')
                ELSE 'recounted' END AS movement
    FROM standings
    WINDOW in_order AS (PARTITION BY id ORDER BY changed_at, change_id)
)
SELECT date_trunc('week', changed_at)::DATE AS week_start, movement,
       count(*) AS changes, sum(gain)::BIGINT AS employees
FROM moves
WHERE op <> 'base' AND gain <> 0
GROUP BY ALL
