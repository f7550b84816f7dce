-- What each hour of loading brought.
WITH loaded(table_name, client_id, dated, loaded_at) AS (
    SELECT 'client_snapshots', client_id, snap_date, loaded_at FROM client_snapshots
    UNION ALL SELECT 'flow_ledger', client_id, flow_date, loaded_at FROM flow_ledger
    UNION ALL SELECT 'monthly_returns', client_id, report_date, loaded_at FROM monthly_returns
),
hourly AS (
    SELECT table_name, date_trunc('hour', loaded_at) AS load_hour, count(*) AS row_count,
           count(DISTINCT client_id) AS clients, min(dated) AS first_date, max(dated) AS last_date,
           date_sub('second', min(loaded_at), max(loaded_at)) AS "seconds"
    FROM loaded WHERE loaded_at IS NOT NULL GROUP BY ALL
)
SELECT *, load_hour = max(load_hour) OVER (PARTITION BY table_name) AS is_latest FROM hourly
