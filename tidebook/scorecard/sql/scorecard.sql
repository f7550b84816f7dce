-- Results against targets. Achievement is worked out in whole numbers, so that it rounds exactly.
WITH due AS (
    SELECT a.crm_id, a.indicator_code, a.yyyymm, indicator_type, weight, target_value, is_inverted,
           a.indicator_code IN (SELECT indicator_code FROM scorecard_formulas WHERE has_error) AS failed,
           coalesce(f.realized, if(aggregation = 'COUNT', 0, NULL)) AS result
    FROM assigned_months a
    JOIN people p ON p.crm_id = a.crm_id
    LEFT JOIN targets_load t ON (t.crm_id, t.indicator_code, t.yyyymm) = (a.crm_id, a.indicator_code, a.yyyymm)
    LEFT JOIN scorecard_formulas f
           ON f.indicator_code = a.indicator_code AND f.adviser_code = p.adviser_code AND f.yyyymm = a.yyyymm
    WHERE EXISTS (SELECT 1 FROM targets_load x WHERE x.crm_id = a.crm_id AND x.yyyymm = a.yyyymm)
),
fractions AS (
    SELECT *, if(failed, NULL, result) AS realized,
           nullif((target_value::DECIMAL(38, 2) * 100)::HUGEINT, 0) AS below,
           (realized::DECIMAL(38, 4) * 1000000)::HUGEINT AS plain,
           if(is_inverted, 20000 * below - plain, plain) AS above,
           sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below))) AS hundredths,
           (if(abs(hundredths) > 99999, sign(hundredths) * 99999, hundredths)::INT * 0.01)::DECIMAL(5, 2)
               AS achievement
    FROM due
)
SELECT crm_id, indicator_code, yyyymm, indicator_type, weight, target_value, realized, achievement,
       if(indicator_type = 'CARD', round(achievement * weight * 0.01, 2), NULL)::DECIMAL(5, 2) AS weighted,
       CASE WHEN achievement >= 120 THEN 'SUPERADO' WHEN achievement >= 100 THEN 'ATINGIDO'
            WHEN achievement >= 80 THEN 'PARCIAL' WHEN achievement < 80 THEN 'NAO_ATINGIDO' END AS status,
       failed AS has_error
FROM fractions
