-- Wealth, flows, return and latest score of each client and month.
WITH month_ends AS (
    SELECT client_id, strftime(snap_date, '%Y%m')::INT AS yyyymm, w.adviser_code, unit_name, status, months_as_client,
           w.net_wealth, potential
    FROM wealth_by_client w LEFT JOIN client_profile_history USING (client_id, snap_date)
),
flows AS (
    SELECT client_id, strftime(as_of, '%Y%m')::INT AS yyyymm, sum(inflow) AS inflow, sum(redeemed) AS redeemed,
           sum(net_flow) AS net_flow
    FROM net_flow_by_client GROUP BY ALL
),
months AS (SELECT * FROM month_ends FULL JOIN flows USING (client_id, yyyymm))
SELECT m.client_id, m.yyyymm, client_name, client_type, m.adviser_code, unit_name, m.status, months_as_client,
       net_wealth, potential, coalesce(inflow, 0)::DECIMAL(28, 2) AS inflow,
       coalesce(redeemed, 0)::DECIMAL(28, 2) AS redeemed, coalesce(net_flow, 0)::DECIMAL(28, 2) AS net_flow,
       r.r_month, r.r_12m,
       (SELECT any_value(b.r_12m) FROM benchmark_compounded b WHERE b.yyyymm = m.yyyymm) AS benchmark_12m,
       s.adviser_score AS last_score, s.answered_on AS last_answered_on
FROM months m
LEFT JOIN client_dim c ON c.client_id = m.client_id
LEFT JOIN returns_compounded r ON r.client_id = m.client_id AND r.yyyymm = m.yyyymm
LEFT JOIN (SELECT * FROM survey_fact WHERE adviser_class IS NOT NULL) s
       ON s.client_id = m.client_id AND strftime(s.answered_on, '%Y%m')::INT <= m.yyyymm
QUALIFY row_number() OVER (PARTITION BY m.client_id, m.yyyymm ORDER BY s.answered_on DESC, s.survey_id DESC) = 1
