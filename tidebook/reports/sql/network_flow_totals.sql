-- Monthly flow of the whole network.
SELECT as_of, count(*) AS advisers, sum(inflow)::DECIMAL(28, 2) AS inflow,
       sum(redeemed)::DECIMAL(28, 2) AS redeemed, sum(net_flow)::DECIMAL(28, 2) AS net_flow
FROM net_flow_by_adviser GROUP BY as_of
