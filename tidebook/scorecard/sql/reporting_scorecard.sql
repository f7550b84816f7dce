-- The standard catalogue over the reporting tables. `per_unit` is 100 over the target, which keeps it exact.
WITH catalogue(indicator_code, weight, target_value, per_unit) AS (
    VALUES ('NET_FLOW', 40, 500000, 0.0002), ('ABOVE_BENCHMARK', 10, 0.5, 200), ('BIG_OPENINGS', 20, 2, 50),
           ('EFFORT', 30, 1, 100)
),
results(indicator_code, adviser_code, yyyymm, realized) AS (
    SELECT 'NET_FLOW', adviser_code, strftime(as_of, '%Y%m')::INT, net_flow::DECIMAL(28, 4) FROM net_flow_by_adviser
    UNION ALL
    SELECT 'ABOVE_BENCHMARK', adviser_code, yyyymm, round(above * 100000 // clients * 0.00001, 4)
    FROM return_vs_benchmark WHERE horizon = 'month'
    UNION ALL
    SELECT 'BIG_OPENINGS', adviser_code, yyyymm, sum(activations_large)::BIGINT
    FROM activations_by_adviser WHERE horizon = 'month' GROUP BY ALL
    UNION ALL
    SELECT 'EFFORT', adviser_code, yyyymm, round(effort, 4) FROM effort_by_adviser
),
scored AS (
    SELECT adviser_code, yyyymm, indicator_code, weight::DECIMAL(18, 2) AS weight,
           target_value::DECIMAL(18, 2) AS target_value, realized::DECIMAL(28, 4) AS realized,
           round(realized * per_unit, 2) AS percent,
           if(abs(percent) > 999.99, sign(percent) * 999.99, percent)::DECIMAL(5, 2) AS achievement,
           round(achievement * weight * 0.01, 2)::DECIMAL(5, 2) AS weighted
    FROM (SELECT DISTINCT adviser_code, yyyymm FROM results) CROSS JOIN catalogue
    LEFT JOIN results USING (adviser_code, yyyymm, indicator_code)
)
SELECT * EXCLUDE (percent),
       CASE WHEN achievement >= 120 THEN 'SUPERADO' WHEN achievement >= 100 THEN 'ATINGIDO'
            WHEN achievement >= 80 THEN 'PARCIAL' WHEN achievement < 80 THEN 'NAO_ATINGIDO' END AS status,
       coalesce(sum(weighted) OVER (PARTITION BY adviser_code, yyyymm), 0)::DECIMAL(15, 2) AS score, false AS has_error
FROM scored
