WITH arrivals AS (
    SELECT feed, change_id, id, changed_at, received_at, count(*) AS copies,
           epoch_us(received_at) - epoch_us(changed_at) AS micros
    FROM (
        SELECT 'contract_feed' AS feed, * FROM contract_feed
        UNION ALL BY NAME
        SELECT 'leasing_feed' AS feed, * FROM leasing_feed
    )
    GROUP BY ALL
)
SELECT feed, changed_at::DATE AS change_day,
       sum(copies)::BIGINT AS deliveries,
       count(*) AS changes,
       count(*) FILTER (received_at::DATE > changed_at::DATE) AS late_changes,
       count(*) FILTER (EXISTS (
           FROM arrivals other
           WHERE other.feed = a.feed AND other.id = a.id
             AND other.changed_at > a.changed_at AND other.received_at < a.received_at
       )) AS overtaken,
       max(if(micros < 0, micros - 999999, micros)) // 1000000 AS max_delay_seconds
FROM arrivals a
GROUP BY feed, change_day
