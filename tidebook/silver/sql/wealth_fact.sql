-- Wealth per client and day. The share is cut to three decimals in whole numbers, so it rounds exactly.
WITH elsewhere AS (
    SELECT client_id, sum(gross_value)::DECIMAL(28, 4) AS external_wealth
    FROM holdings WHERE custody = 'external' GROUP BY client_id
)
SELECT s.client_id, snap_date, s.adviser_code, net_wealth, declared_total,
       round(((net_wealth::DECIMAL(38, 4) * 10000000)::HUGEINT
              // (declared_total::DECIMAL(38, 2) * 100)::HUGEINT)::DECIMAL(30, 0) * 0.001, 2
       )::DECIMAL(20, 2) AS sow_pct,
       external_wealth
FROM daily_snapshots s
LEFT JOIN current_register r ON r.client_id = s.client_id AND declared_total <> 0
LEFT JOIN elsewhere e ON e.client_id = s.client_id
