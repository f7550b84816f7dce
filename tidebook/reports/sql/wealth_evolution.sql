-- The wealth history of clients with six months or more.
SELECT client_id, count(*) AS "months", first(net_wealth ORDER BY snap_date) AS first_wealth,
       last(net_wealth ORDER BY snap_date) AS latest_wealth, avg(change_1::DOUBLE) AS mean_change_pct
FROM wealth_by_client GROUP BY client_id HAVING count(*) >= 6
