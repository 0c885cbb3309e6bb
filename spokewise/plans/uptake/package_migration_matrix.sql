WITH leases AS (
    SELECT contract_id, is_foc, since_consent,
           CASE WHEN config_id IS NULL THEN 'none'
                WHEN config_id = 1 THEN 'inspection'
                WHEN config_id = 3 THEN 'full_service'
                WHEN is_basic THEN 'basic'
                WHEN is_comfort THEN 'comfort'
                WHEN is_unlimited THEN 'unlimited'
                ELSE 'other' END AS package
    FROM lease_terms
    WHERE is_live AND is_ordinary AND service_version = '2.0' AND sign_date < DATE '2025-06-25'
), favourites AS (
    SELECT contract_id, package AS favourite FROM leases WHERE NOT since_consent
    GROUP BY contract_id, package
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY count(*) DESC, package) = 1
)
SELECT is_foc, coalesce(favourite, 'no_history') AS from_package, package AS to_package,
       count(*) AS leases, count(DISTINCT contract_id) AS contracts,
       count(*) / sum(count(*)) OVER (PARTITION BY is_foc, favourite) AS share
FROM leases LEFT JOIN favourites USING (contract_id)
WHERE since_consent
GROUP BY is_foc, favourite, package
