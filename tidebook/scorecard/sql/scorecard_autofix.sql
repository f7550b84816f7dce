-- CARD rows with their weights scaled to 100.
WITH summed AS (
    SELECT * RENAME (weight AS old_weight), sum(weight) OVER (PARTITION BY crm_id, yyyymm) AS weight_sum
    FROM scorecard WHERE indicator_type = 'CARD'
),
scaled AS (
    SELECT *, weight_sum > 0 AND weight_sum <> 100 AS was_fixed,
           if(was_fixed, round(((old_weight * 10000000)::BIGINT // (weight_sum * 100)::BIGINT) * 0.001, 2),
              old_weight)::DECIMAL(18, 2) AS weight
    FROM summed
)
SELECT crm_id, indicator_code, yyyymm, old_weight, weight, achievement,
       round(achievement * weight * 0.01, 2)::DECIMAL(5, 2) AS weighted, was_fixed
FROM scaled
