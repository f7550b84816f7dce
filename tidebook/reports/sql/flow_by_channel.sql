-- Monthly cash flow per channel.
WITH monthly AS (
    SELECT channel, strftime(flow_date, '%Y%m')::INT AS yyyymm, count(*) AS operations,
           count(DISTINCT client_id) AS clients, sum(if(direction = 1, amount, 0))::DECIMAL(28, 2) AS inflow,
           sum(if(direction = -1, amount, 0))::DECIMAL(28, 2) AS outflow,
           sum(if(abs(direction) = 1, amount, 0))::DECIMAL(28, 2) AS net_flow
    FROM flow_ledger GROUP BY ALL
)
SELECT *, (sum(net_flow) OVER (PARTITION BY channel ORDER BY yyyymm))::DECIMAL(28, 2) AS running_net FROM monthly
