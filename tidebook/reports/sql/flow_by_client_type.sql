-- Yearly flow per client type.
SELECT year(as_of)::INT AS flow_year, client_type, count(DISTINCT client_id) AS clients,
       sum(net_flow)::DECIMAL(28, 2) AS net_flow,
       sum(inflow)::DOUBLE / nullif(sum(n_inflows), 0) AS mean_inflow,
       sum(redeemed)::DOUBLE / nullif(sum(n_redemptions), 0) AS mean_redemption
FROM net_flow_by_client GROUP BY ALL
