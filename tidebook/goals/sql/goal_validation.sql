-- Inconsistencies between the standing assignments and the targets.
WITH dated AS (
    SELECT *, printf('%04d-Q%d', yyyymm // 100, (yyyymm % 100 + 2) // 3) AS quarter,
           printf('%04d-%02d', yyyymm // 100, yyyymm % 100) AS month_text
    FROM targets_load
)
SELECT 'WEIGHT_SUM' AS check_name, crm_id, '*' AS indicator_code, quarter AS period,
       sum(weight)::DECIMAL(28, 2) AS found
FROM standing_assignments WHERE indicator_type = 'CARD' GROUP BY crm_id, quarter HAVING sum(weight) <> 100
UNION ALL
SELECT 'NON_CARD_WEIGHT', crm_id, indicator_code, quarter, weight
FROM standing_assignments WHERE indicator_type IN ('GATILHO', 'KPI') AND weight > 0
UNION ALL
SELECT 'ASSIGNMENT_WITHOUT_TARGET', crm_id, indicator_code, quarter, weight
FROM standing_assignments ANTI JOIN dated USING (crm_id, indicator_code, quarter) WHERE indicator_type = 'CARD'
UNION ALL
SELECT 'TARGET_WITHOUT_ASSIGNMENT', crm_id, indicator_code, month_text, target_value
FROM dated ANTI JOIN standing_assignments USING (crm_id, indicator_code, quarter)
UNION ALL
SELECT 'INCOHERENT_TARGET', crm_id, indicator_code, month_text, target_value
FROM dated WHERE minimum_value > target_value OR stretch_value < target_value
