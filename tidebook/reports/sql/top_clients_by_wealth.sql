-- The hundred largest active clients of the latest extract.
SELECT client_id, adviser_code, segment, net_wealth, declared_wealth, revenue_month,
       date_diff('month', signup_date, snap_date)::INT AS months_as_client
FROM daily_snapshots WHERE is_active AND snap_date = (SELECT max(snap_date) FROM client_snapshots)
ORDER BY net_wealth DESC, client_id LIMIT 100
