-- One wide row per person and month.
SELECT * FROM (SELECT *, lower(indicator_code) AS code FROM scorecard WHERE indicator_type = 'CARD')
PIVOT (max(realized) AS realized, max(target_value) AS target, max(achievement) AS achievement,
       max(weighted) AS weighted
       FOR code IN ('net_flow', 'gross_in', 'big_openings', 'loyalty', 'big_clients', 'idle_share')
       GROUP BY crm_id, yyyymm)
