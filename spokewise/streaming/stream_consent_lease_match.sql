SELECT DISTINCT c.change_id AS consent_change_id, l.change_id AS lease_change_id,
       contract_id, l.id AS lease_id, config_id,
       (epoch_us(l.changed_at) - epoch_us(c.changed_at)) // 1000000 AS seconds_after_consent
FROM contract_feed c
JOIN leasing_feed l
  ON contract_id = c.id
 AND l.changed_at >= c.changed_at AND l.changed_at < c.changed_at + INTERVAL 30 DAY
WHERE c.op <> 'delete' AND service_version = '2.0' AND consent_date = c.changed_at::DATE
  AND l.op = 'insert'
