-- The client table after a full load on 2025-03-15 and a windowed merge on 2025-07-15.
WITH runs AS (
    SELECT *, if(scope = 'early', DATE '2025-03-15', DATE '2025-07-15') AS loaded_on,
           as_of BETWEEN DATE '2025-02-01' AND DATE '2025-07-14' AS in_window
    FROM client_flows_by_scope
    WHERE scope = 'early' OR in_window
),
actions AS (
    SELECT as_of, client_id, adviser_code,
           CASE WHEN NOT bool_or(in_window) THEN 'keep'
                WHEN bool_and(scope = 'all') THEN 'insert' WHEN bool_and(scope = 'early') THEN 'delete'
                WHEN count(DISTINCT (inflow, redeemed, n_inflows, n_redemptions, client_name, adviser_name,
                                     months_as_client, last_inflow, last_redemption)) = 2 THEN 'update'
                ELSE 'keep' END AS action
    FROM runs GROUP BY as_of, client_id, adviser_code
)
SELECT as_of, client_id, adviser_code, action, inflow, redeemed, net_flow, n_inflows, n_redemptions,
       months_as_client, last_inflow, last_redemption, loaded_on,
       sha256(concat_ws('|', as_of, client_id, adviser_code, inflow, redeemed,
                        coalesce(months_as_client, 0))) AS row_hash
FROM runs JOIN actions USING (as_of, client_id, adviser_code)
WHERE (scope = 'all') = (action IN ('insert', 'update'))
