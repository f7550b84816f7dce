-- Each person's CARD indicators per quarter.
SELECT crm_id, quarter, list(indicator_code ORDER BY weight DESC, indicator_code) AS indicators,
       sum(weight)::DECIMAL(28, 2) AS weight_sum,
       CASE WHEN weight_sum = 100 THEN 'ok' WHEN weight_sum > 100 THEN 'over' ELSE 'under' END AS status
FROM standing_assignments WHERE indicator_type = 'CARD' GROUP BY crm_id, quarter
