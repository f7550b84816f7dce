-- Monthly cash totals per adviser over the whole ledger.
SELECT adviser_code, strftime(flow_date, '%Y%m')::INT AS yyyymm, count(*) AS movements,
       sum(if(direction = 1 AND amount > 0, amount, 0))::DECIMAL(28, 2) AS inflow,
       sum(if(direction = -1 AND amount < 0, amount, 0))::DECIMAL(28, 2) AS redeemed,
       (inflow + redeemed)::DECIMAL(28, 2) AS net_flow, max(loaded_at) AS last_loaded_at
FROM flow_ledger GROUP BY 1, 2
