-- The whole source is rebuilt for each refresh.
WITH refreshes AS (
    SELECT DATE '2026-09-21' + 7 * range::INT AS refresh_date FROM range(14)
),
leases AS (
    FROM refreshes JOIN leasing_states ON changed_at < refresh_date
    QUALIFY row_number() OVER (
        PARTITION BY refresh_date, id ORDER BY changed_at DESC, change_id DESC
    ) = 1 AND op <> 'delete'
),
contracts AS (
    FROM refreshes JOIN contract_states ON changed_at < refresh_date
    QUALIFY row_number() OVER (
        PARTITION BY refresh_date, id ORDER BY changed_at DESC, change_id DESC
    ) = 1 AND op <> 'delete'
)
SELECT l.refresh_date, date_trunc('month', start_date)::DATE AS start_month,
       count(*) AS leases, count(*) - count(config_id) AS no_service
FROM leases l
JOIN contracts c ON c.id = l.contract_id AND c.refresh_date = l.refresh_date
WHERE state IN ('active', 'ending') AND change_type_id IS NULL AND service_version = '2.0'
  AND coalesce(config_id NOT IN (1, 3), true)
  AND create_date > coalesce(consent_date, DATE '2025-06-25')
GROUP BY ALL
