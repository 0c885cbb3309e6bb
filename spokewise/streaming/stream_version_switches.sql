WITH switches AS (
    FROM contract_states
    WHERE op <> 'delete' AND service_version IN ('1.0', '2.0')
    QUALIFY service_version
        <> lag(service_version) OVER (PARTITION BY id ORDER BY changed_at, change_id)
)
SELECT id AS contract_id,
       count(*) FILTER (service_version = '2.0') AS to_new,
       count(*) FILTER (service_version = '1.0') AS to_legacy,
       min(changed_at) AS first_switch_at,
       max(changed_at) AS last_switch_at,
       last(service_version ORDER BY changed_at, change_id) AS last_version
FROM switches
GROUP BY ALL
