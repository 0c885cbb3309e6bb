WITH clusters AS (
    SELECT service_version, start_month, count(*) AS size, count(config_id) AS booked,
           sum(booked) OVER same_month / sum(size) OVER same_month AS rate
    FROM counted_leases
    WHERE service_version IN ('1.0', '2.0') AND is_foc AND start_date IS NOT NULL
    GROUP BY service_version, start_month, contract_id
    WINDOW same_month AS (PARTITION BY service_version, start_month)
)
SELECT service_version, start_month, sum(size)::BIGINT AS leases, count(*) AS contracts,
       rate AS uptake_rate,
       sqrt(sum((booked - rate * size) ** 2) * contracts / nullif(contracts - 1, 0)) / leases
           AS std_error,
       if(contracts > 1, greatest(rate - 1.96 * std_error, 0), NULL) AS lower_bound,
       if(contracts > 1, least(rate + 1.96 * std_error, 1), NULL) AS upper_bound
FROM clusters
GROUP BY service_version, start_month, rate
