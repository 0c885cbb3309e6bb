WITH tested AS (
    SELECT partner_id, partner.name AS employer, create_date,
           service_version = '2.0' AND is_old_package AS too_old,
           service_version = '1.0' AND (is_basic OR is_comfort OR is_unlimited) AS too_new,
           is_mandatory AND config_id IS NULL AS left_out
    FROM counted_leases
    JOIN partner ON partner.id = partner_id
)
SELECT partner_id, employer, count(*) AS leases,
       count(*) FILTER (too_old) AS legacy_on_new,
       count(*) FILTER (too_new) AS new_on_legacy,
       count(*) FILTER (left_out) AS mandatory_without_service,
       (legacy_on_new + new_on_legacy + mandatory_without_service) / leases AS mismatch_share,
       max(create_date) FILTER (too_old OR too_new OR left_out) AS last_mismatch_at
FROM tested
GROUP BY partner_id, employer
HAVING mismatch_share > 0
