WITH outcomes AS (
    SELECT t.service_version,
           CASE WHEN t.id IS NULL THEN 'no_contract'
                WHEN (t.service_version IN ('1.0', '2.0')) IS NOT TRUE THEN 'other_version'
                WHEN is_live IS NOT TRUE THEN 'not_live'
                WHEN NOT is_ordinary THEN 'changed'
                WHEN since_consent IS NOT TRUE THEN 'before_consent'
                WHEN t.service_version = '2.0' THEN if(is_old_package, 'foreign_package', 'counted')
                WHEN (t.start_date > DATE '2025-06-25') IS NOT TRUE THEN 'early_start'
                WHEN t.config_id NOT IN (1, 3) THEN 'foreign_package'
                ELSE 'counted' END AS outcome
    FROM leasing l
    LEFT JOIN lease_terms t ON t.id = l.id
)
SELECT service_version, outcome, count(*) AS leases,
       count(*) / sum(count(*)) OVER (PARTITION BY service_version) AS share
FROM outcomes
GROUP BY service_version, outcome
