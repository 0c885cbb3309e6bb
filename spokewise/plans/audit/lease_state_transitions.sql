WITH moves AS (
    SELECT id, op, if(op = 'delete', '(absent)', coalesce(state, '(null)')) AS to_state,
           lag(to_state, 1, '(absent)') OVER (PARTITION BY id ORDER BY changed_at, change_id)
               AS from_state
    FROM leasing_states
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT id) AS leases,
       count(*) FILTER (to_state IN ('active', 'ending'))
           - count(*) FILTER (from_state IN ('active', 'ending')) AS live_effect
FROM moves
WHERE op <> 'base' AND from_state <> to_state
GROUP BY from_state, to_state
