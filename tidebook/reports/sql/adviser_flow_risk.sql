-- Warning signs for each active adviser.
SELECT p.crm_id, adviser_code, count(*) FILTER (net_flow < 0) AS negative_months,
       coalesce(sum(net_flow) FILTER (net_flow < 0), 0)::DECIMAL(28, 2) AS negative_sum,
       negative_months > 3 AS is_draining,
       CASE WHEN sum(clients_only_out) > 5 AND sum(clients_in) > 0
            THEN 100 * sum(clients_only_out) / sum(clients_in) END AS only_out_pct,
       max(as_of) AS last_as_of, coalesce(last_as_of < DATE '2025-04-15', true) AS is_idle
FROM people p LEFT JOIN net_flow_by_adviser USING (adviser_code)
WHERE adviser_code IS NOT NULL AND ended_on IS NULL
GROUP BY p.crm_id, adviser_code
