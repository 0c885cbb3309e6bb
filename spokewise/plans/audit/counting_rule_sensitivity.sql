WITH tested AS (
    SELECT *, is_live AND is_ordinary AND since_consent AND NOT is_old_package AS is_published
    FROM lease_terms
    WHERE service_version = '2.0'
)
SELECT start_month,
       count(*) FILTER (is_published) AS baseline,
       count(*) FILTER (is_ordinary AND since_consent AND NOT is_old_package) AS any_state,
       count(*) FILTER (is_live AND since_consent AND NOT is_old_package) AS with_changes,
       count(*) FILTER (is_live AND is_ordinary AND NOT is_old_package) AS any_create_date,
       count(*) FILTER (is_live AND is_ordinary AND since_consent) AS with_legacy,
       count(consent_date) FILTER (is_published) AS consent_required,
       count(*) FILTER (is_published AND create_date::DATE <> service_start) AS without_start_day
FROM tested
GROUP BY ALL
