-- The findings of all eight score-card checks.
SELECT DISTINCT 'V01' AS check_id, crm_id, '*' AS indicator_code, yyyymm, 'ERROR' AS severity
FROM assigned_months ANTI JOIN scorecard USING (crm_id, yyyymm)
UNION ALL
SELECT 'V02', crm_id, '*', yyyymm, 'ERROR' FROM scorecard WHERE indicator_type = 'CARD'
GROUP BY crm_id, yyyymm HAVING abs(sum(weight) - 100) >= 0.01
UNION ALL
SELECT 'V03', crm_id, indicator_code, yyyymm, 'WARNING' FROM scorecard
WHERE indicator_type = 'CARD' AND NOT has_error AND realized IS NULL
UNION ALL
SELECT 'V04', crm_id, indicator_code, yyyymm, 'ERROR' FROM scorecard
WHERE indicator_type IN ('CARD', 'GATILHO') AND target_value IS NULL
UNION ALL
SELECT 'V05', crm_id, indicator_code, yyyymm, if(achievement BETWEEN -100 AND 500, 'WARNING', 'ERROR')
FROM scorecard WHERE achievement NOT BETWEEN -50 AND 300
UNION ALL
SELECT 'V06', crm_id, indicator_code, yyyymm, 'ERROR' FROM scorecard WHERE has_error
UNION ALL
SELECT 'V07', crm_id, indicator_code, yyyymm, 'WARNING' FROM scorecard
WHERE abs(weighted - achievement * weight * 0.01) > 0.01
UNION ALL
SELECT 'V08', crm_id, indicator_code, yyyymm, 'ERROR' FROM scorecard GROUP BY ALL HAVING count(*) > 1
