-- Net flow per calendar month in the facts and in both reporting tables.
WITH amounts(side, dated, net) AS (
    SELECT 'fact', flow_date, total_amount::DECIMAL(28, 2) FROM gross_inflows
    UNION ALL SELECT 'fact', flow_date, total_amount FROM redemptions
    UNION ALL SELECT 'adviser', as_of, net_flow FROM net_flow_by_adviser
    UNION ALL SELECT 'client', as_of, net_flow FROM net_flow_by_client
)
SELECT yyyymm, count(*) FILTER (side = 'fact') AS fact_rows, count(*) FILTER (side = 'adviser') AS adviser_rows,
       count(*) FILTER (side = 'client') AS client_rows,
       coalesce(sum(net) FILTER (side = 'fact'), 0)::DECIMAL(28, 2) AS fact_net,
       coalesce(sum(net) FILTER (side = 'adviser'), 0)::DECIMAL(28, 2) AS adviser_net,
       coalesce(sum(net) FILTER (side = 'client'), 0)::DECIMAL(28, 2) AS client_net,
       CASE WHEN fact_rows = 0 THEN 'no_data' WHEN fact_net = adviser_net AND adviser_net = client_net THEN 'ok'
            ELSE 'mismatch' END AS status
FROM calendar_dim LEFT JOIN amounts ON dated = cal_date GROUP BY yyyymm
