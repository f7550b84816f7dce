-- Errors found in three months or more.
SELECT check_id, crm_id, indicator_code, count(DISTINCT yyyymm) AS occurrences,
       min(yyyymm) AS first_yyyymm, max(yyyymm) AS last_yyyymm
FROM scorecard_validation WHERE severity = 'ERROR' GROUP BY ALL HAVING occurrences >= 3
