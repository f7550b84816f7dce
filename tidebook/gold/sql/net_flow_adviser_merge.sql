-- The adviser table after a run on 2025-03-15 and another on 2025-07-15.
WITH runs AS (
    SELECT *, if(scope = 'early', DATE '2025-03-15', DATE '2025-07-15') AS loaded_on
    FROM adviser_flows_by_scope
    WHERE as_of BETWEEN DATE '2020-01-01' AND loaded_on - 1
),
actions AS (
    SELECT as_of, adviser_code,
           CASE WHEN bool_and(scope = 'all') THEN 'insert' WHEN bool_and(scope = 'early') THEN 'delete'
                WHEN count(DISTINCT (inflow, redeemed, clients_in, clients_out, adviser_name, adviser_status,
                                     unit_name)) = 2 THEN 'update'
                ELSE 'keep' END AS action
    FROM runs GROUP BY as_of, adviser_code
)
SELECT as_of, adviser_code, action, adviser_name, adviser_status, unit_name, inflow, redeemed, net_flow,
       clients_in, clients_out, loaded_on,
       sha256(concat_ws('|', as_of, adviser_code, inflow, redeemed, clients_in)) AS row_hash
FROM runs JOIN actions USING (as_of, adviser_code)
WHERE (scope = 'all') = (action IN ('insert', 'update'))
