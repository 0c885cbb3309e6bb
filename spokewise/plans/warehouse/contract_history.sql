WITH moments AS (
    SELECT DISTINCT ON (id, changed_at)
           id, changed_at, op = 'delete' AS is_gone,
           service_version, consent_option, consent_date, employee_count,
           if(is_gone, 'gone', to_json([service_version, consent_option, consent_date::TEXT,
                                        employee_count::TEXT])::TEXT) AS terms
    FROM contract_states
    ORDER BY change_id DESC
),
turns AS (
    FROM moments
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id AS contract_id,
       (count(*) FILTER (NOT is_gone) OVER in_order)::INT AS period_no,
       if(isfinite(changed_at), changed_at, NULL) AS valid_from,
       lead(changed_at) OVER in_order AS valid_to,
       service_version, consent_option, consent_date, employee_count
FROM turns
WINDOW in_order AS (PARTITION BY id ORDER BY changed_at)
QUALIFY NOT is_gone
