WITH shares AS (
    SELECT start_month, contract_id, count(config_id) / count(*) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY start_month) AS share
    FROM new_leases WHERE start_date IS NOT NULL AND NOT is_old_package
    GROUP BY start_month, contract_id
), months AS (
    SELECT start_month, sum(rate * share) AS rate FROM shares GROUP BY start_month
), compared AS (
    SELECT l.start_month, (e.rate + l.rate) / 2 AS overall
    FROM months l JOIN months e ON e.start_month + INTERVAL 1 MONTH = l.start_month
), earlier AS (
    SELECT * REPLACE ((start_month + INTERVAL 1 MONTH)::DATE AS start_month) FROM shares
)
SELECT start_month, contract_id,
       CASE WHEN e.rate IS NULL THEN 'entered' WHEN l.rate IS NULL THEN 'left' ELSE 'both' END
           AS presence,
       if(presence = 'both', (e.share + l.share) / 2 * (l.rate - e.rate), 0) AS rate_effect,
       CASE presence WHEN 'both' THEN (l.share - e.share) * ((e.rate + l.rate) / 2 - overall)
                     WHEN 'entered' THEN l.share * (l.rate - overall)
                     ELSE -e.share * (e.rate - overall) END AS mix_effect
FROM shares l
FULL JOIN earlier e USING (start_month, contract_id)
JOIN compared USING (start_month)
