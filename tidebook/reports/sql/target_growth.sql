-- Growth of targets by month and by year.
WITH yearly AS (
    SELECT crm_id, indicator_code, yyyymm // 100 AS target_year, sum(target_value)::DECIMAL(28, 2) AS summed
    FROM targets_load GROUP BY ALL
),
monthly AS (
    SELECT *, yyyymm // 100 AS target_year,
           lag(target_value) OVER (PARTITION BY crm_id, indicator_code ORDER BY yyyymm) AS base
    FROM targets_load
)
SELECT crm_id, indicator_code, yyyymm, target_value,
       CASE WHEN base > 0 THEN 100 * (target_value - base)::DOUBLE / base::DOUBLE END AS mom_pct,
       y.summed AS year_target, p.summed AS prev_year_target,
       CASE WHEN p.summed > 0 THEN 100 * (y.summed - p.summed)::DOUBLE / p.summed::DOUBLE END AS yoy_pct
FROM monthly
JOIN yearly y USING (crm_id, indicator_code, target_year)
LEFT JOIN (SELECT * REPLACE (target_year + 1 AS target_year) FROM yearly) p
    USING (crm_id, indicator_code, target_year)
