-- Clients ranked by yearly net flow.
WITH yearly AS (
    SELECT client_id, year(as_of)::INT AS flow_year, client_type, sum(net_flow)::DECIMAL(28, 2) AS net_flow,
           count(DISTINCT as_of) AS "months", count(DISTINCT adviser_code) AS advisers
    FROM net_flow_by_client GROUP BY ALL
)
SELECT *, advisers > 3 AS is_hopping, rank() OVER (PARTITION BY flow_year ORDER BY net_flow DESC) AS place,
       rank() OVER (PARTITION BY flow_year, client_type ORDER BY net_flow DESC) AS place_in_type
FROM yearly
