WITH tested AS (
    SELECT start_month,
           unnest(['basic', 'comfort', 'unlimited', 'none']) AS tier,
           unnest([is_basic, is_comfort, is_unlimited, config_id IS NULL]) AS is_booked
    FROM new_leases
    WHERE start_date IS NOT NULL
),
tiers AS (
    SELECT start_month, tier, count(*) FILTER (is_booked) AS leases, count(*) AS total
    FROM tested
    GROUP BY ALL
)
SELECT t.start_month, t.tier, t.leases, t.leases / t.total AS share,
       t.leases / t.total - one.leases / one.total AS share_change,
       (t.leases + coalesce(one.leases, 0) + coalesce(two.leases, 0))
           / (t.total + coalesce(one.total, 0) + coalesce(two.total, 0)) AS share_3m
FROM tiers t
LEFT JOIN tiers one ON one.tier = t.tier AND one.start_month = t.start_month - INTERVAL 1 MONTH
LEFT JOIN tiers two ON two.tier = t.tier AND two.start_month = t.start_month - INTERVAL 2 MONTH
