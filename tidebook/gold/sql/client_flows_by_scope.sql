-- Client net flow for each scope of the movements.
WITH sums AS (
    SELECT scope, as_of, client_id, adviser_code,
           coalesce(sum(total_amount) FILTER (is_inflow), 0)::DECIMAL(28, 2) AS inflow,
           coalesce(sum(total_amount) FILTER (NOT is_inflow), 0)::DECIMAL(28, 2) AS redeemed,
           sum(total_amount)::DECIMAL(28, 2) AS net_flow,
           count(*) FILTER (is_inflow) AS n_inflows,
           count(*) FILTER (NOT is_inflow) AS n_redemptions,
           coalesce(avg(total_amount::DOUBLE) FILTER (is_inflow), 0) AS mean_inflow,
           coalesce(avg(total_amount::DOUBLE) FILTER (NOT is_inflow), 0) AS mean_redemption
    FROM dated_movements WHERE as_of IS NOT NULL GROUP BY ALL
),
histories AS (
    SELECT scope, client_id, min(flow_date) AS first_flow, max(flow_date) FILTER (is_inflow) AS last_inflow,
           max(flow_date) FILTER (NOT is_inflow) AS last_redemption
    FROM dated_movements GROUP BY ALL
)
SELECT scope, as_of, client_id, adviser_code,
       coalesce(client_name, 'Cliente não identificado') AS client_name,
       coalesce(client_type, 'Não definido') AS client_type, adviser_name, unit_name,
       s.inflow, s.redeemed, s.net_flow, n_inflows, n_redemptions, s.mean_inflow, s.mean_redemption,
       date_diff('month', signup_date, as_of)::INT AS months_as_client, first_flow, last_inflow, last_redemption
FROM sums s
JOIN histories USING (scope, client_id)
JOIN adviser_flows_by_scope USING (scope, as_of, adviser_code)
LEFT JOIN client_dim USING (client_id)
