-- The top twenty advisers of each month.
SELECT as_of, adviser_code, adviser_name, unit_name, net_flow, clients_in,
       rank() OVER (PARTITION BY as_of ORDER BY net_flow DESC) AS place,
       100 * inflow::DOUBLE / sum(inflow::DOUBLE) OVER (PARTITION BY as_of) AS inflow_share_pct
FROM net_flow_by_adviser QUALIFY place <= 20
