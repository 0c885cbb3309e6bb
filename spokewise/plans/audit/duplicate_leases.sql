WITH numbered AS (
    SELECT id, contract_id, id IN (SELECT id FROM countable_leases) AS counts,
           translate(regexp_replace(name, '^ +| +$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lease_number
    FROM leasing
    WHERE contract_id IS NOT NULL AND lease_number <> ''
)
SELECT id AS lease_id, min(id) OVER same AS original_id, contract_id,
       count(*) OVER same AS entries,
       counts AND sum(counts::INT) OVER (same ORDER BY id) > 1 AS double_counted
FROM numbered
WINDOW same AS (PARTITION BY contract_id, lease_number)
QUALIFY lease_id > original_id
