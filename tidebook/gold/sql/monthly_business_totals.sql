-- The network's monthly totals from three reporting tables.
WITH surveys AS (
    SELECT yyyymm, sum(sent) AS sent, sum(answered) AS answered, avg(response_rate) AS mean_response_rate
    FROM nps_by_adviser GROUP BY ALL
),
performance AS (
    SELECT yyyymm, sum(clients) AS clients, sum(above) AS above, avg(share_above) AS mean_share_above
    FROM return_vs_benchmark WHERE horizon = 'month' GROUP BY ALL
),
openings AS (
    SELECT yyyymm, sum(activations_large + activations_small) AS activations,
           sum(enablements_large + enablements_small) AS enablements
    FROM activations_by_adviser WHERE horizon = 'month' GROUP BY ALL
)
SELECT yyyymm, coalesce(sent, 0)::BIGINT AS sent, coalesce(answered, 0)::BIGINT AS answered, mean_response_rate,
       coalesce(clients, 0)::BIGINT AS clients, coalesce(above, 0)::BIGINT AS above, mean_share_above,
       coalesce(activations, 0)::BIGINT AS activations, coalesce(enablements, 0)::BIGINT AS enablements
FROM surveys FULL JOIN performance USING (yyyymm) FULL JOIN openings USING (yyyymm)
