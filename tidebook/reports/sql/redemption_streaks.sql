-- Runs of negative months, found by the difference of two row numbers.
WITH monthly AS (
    SELECT client_id, as_of, sum(net_flow) AS net,
           row_number() OVER (PARTITION BY client_id ORDER BY as_of DESC) AS from_end
    FROM net_flow_by_client GROUP BY client_id, as_of
),
negative AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY client_id ORDER BY as_of DESC) AS run
    FROM monthly WHERE net < 0
)
SELECT client_id, min(as_of) AS first_as_of, max(as_of) AS last_as_of, count(*) AS "months",
       sum(net)::DECIMAL(28, 2) AS net_flow, min(from_end) = 1 AS is_ongoing
FROM negative GROUP BY client_id, run HAVING count(*) >= 3
