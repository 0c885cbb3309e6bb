WITH weeks AS (
    SELECT if(consent_date IS NULL, 'sign', 'consent') AS start_source,
           floor((create_date::DATE - service_start) / 7)::INT AS lag_week,
           count(*) AS leases,
           count(*) FILTER (is_old_package) AS legacy_leases
    FROM new_leases
    WHERE service_start IS NOT NULL
    GROUP BY ALL
)
SELECT *, legacy_leases / leases AS legacy_share,
       sum(legacy_leases) OVER (PARTITION BY start_source ORDER BY lag_week)
           / nullif(sum(legacy_leases) OVER (PARTITION BY start_source), 0) AS legacy_share_to_date
FROM weeks
