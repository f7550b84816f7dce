-- Both merged tables after each run against the fresh tables. Version 0 is the fresh one.
WITH adviser_versions AS (
    SELECT 0 AS version, * FROM net_flow_by_adviser
    UNION ALL BY NAME SELECT 1 AS version, * FROM adviser_flows_by_scope
    WHERE scope = 'early' AND as_of BETWEEN DATE '2020-01-01' AND DATE '2025-03-14'
    UNION ALL BY NAME SELECT 2 AS version, * FROM net_flow_adviser_merge WHERE action <> 'delete'
),
client_versions AS (
    SELECT 0 AS version, * FROM net_flow_by_client
    UNION ALL BY NAME SELECT 1 AS version, * FROM client_flows_by_scope WHERE scope = 'early'
    UNION ALL BY NAME SELECT 2 AS version, * FROM net_flow_client_merge WHERE action <> 'delete'
),
versions AS (
    SELECT 'net_flow_by_adviser' AS table_name, version, as_of, NULL::BIGINT AS client_id, adviser_code, inflow,
           redeemed, net_flow, to_json((adviser_name, adviser_status, unit_name, clients_in, clients_out)) AS rest
    FROM adviser_versions
    UNION ALL
    SELECT 'net_flow_by_client', version, as_of, client_id, adviser_code, inflow, redeemed, net_flow,
           to_json((n_inflows, n_redemptions, months_as_client, last_inflow, last_redemption))
    FROM client_versions
),
keyed AS (
    SELECT table_name, after_run, as_of, client_id, adviser_code,
           sum(net_flow) FILTER (version > 0) AS stored, sum(net_flow) FILTER (version = 0) AS fresh,
           count(DISTINCT (inflow, redeemed, net_flow, rest)) > 1 AS is_changed,
           count(DISTINCT (inflow, redeemed)) > 1 AS has_new_amounts
    FROM versions JOIN (VALUES (1), (2)) runs(after_run) ON version IN (0, after_run) GROUP BY ALL
)
SELECT table_name, after_run, strftime(as_of, '%Y%m')::INT AS yyyymm, count(stored) AS stored_rows,
       count(fresh) AS fresh_rows,
       if(count(client_id) > 0, count(DISTINCT client_id) FILTER (stored IS NOT NULL), NULL) AS stored_clients,
       if(count(client_id) > 0, count(DISTINCT client_id) FILTER (fresh IS NOT NULL), NULL) AS fresh_clients,
       coalesce(sum(stored), 0)::DECIMAL(28, 2) AS stored_net, coalesce(sum(fresh), 0)::DECIMAL(28, 2) AS fresh_net,
       count(*) - stored_rows AS missing_rows, count(*) - fresh_rows AS extra_rows,
       count(*) FILTER (is_changed) AS changed_rows, count(*) FILTER (has_new_amounts) AS changed_amounts,
       missing_rows + extra_rows + changed_rows > 0 AS is_stale
FROM keyed GROUP BY 1, 2, 3
