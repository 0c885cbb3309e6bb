SELECT start_month,
       (row_number() OVER (PARTITION BY start_month ORDER BY count(*) DESC, partner_id))::INT
           AS place,
       partner_id, partner.name AS employer, count(*) AS leases,
       count(*) / sum(count(*)) OVER (PARTITION BY start_month) AS month_share
FROM new_leases
JOIN partner ON partner.id = partner_id
WHERE start_date IS NOT NULL AND NOT is_old_package
GROUP BY start_month, partner_id, employer
QUALIFY place <= 10
