-- Inflows and redemptions with their month's as_of: all of them, and those known on 2025-03-15 ('early').
WITH movements AS (
    SELECT *, true AS is_inflow FROM inflow_arrivals UNION ALL SELECT *, false FROM redemption_arrivals
),
scoped AS (
    SELECT 'all' AS scope, * FROM movements
    UNION ALL
    SELECT 'early', * FROM movements WHERE coalesce(loaded_at < TIMESTAMP '2025-03-15', true)
)
SELECT *, max(flow_date) FILTER (is_inflow) OVER (PARTITION BY scope, date_trunc('month', flow_date)) AS as_of
FROM scoped
