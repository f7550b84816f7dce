-- The rows of each table and month that a retention run on 2025-09-05 keeps and archives.
WITH cutoffs(layer, cutoff) AS (
    VALUES ('bronze', DATE '2025-06-07'), ('log', DATE '2024-09-05'), ('silver', DATE '2023-09-05'),
           ('gold', DATE '2020-09-05')
),
timed(table_name, layer, moment) AS (
    SELECT 'client_snapshots', 'bronze', loaded_at FROM client_snapshots
    UNION ALL SELECT 'flow_ledger', 'bronze', loaded_at FROM flow_ledger
    UNION ALL SELECT 'account_moves', 'bronze', loaded_at FROM account_moves
    UNION ALL SELECT 'client_register', 'bronze', loaded_at FROM client_register
    UNION ALL SELECT 'monthly_returns', 'bronze', loaded_at FROM monthly_returns
    UNION ALL SELECT 'holdings', 'bronze', loaded_at FROM holdings
    UNION ALL SELECT 'survey_records', 'bronze', loaded_at FROM survey_records
    UNION ALL SELECT 'processing_log', 'log', start_time FROM processing_log
),
monthly(table_name, layer, yyyymm) AS (
    SELECT 'client_profile_history', 'silver', strftime(snap_date, '%Y%m')::INT FROM client_profile_history
    UNION ALL SELECT 'wealth_fact', 'silver', strftime(snap_date, '%Y%m')::INT FROM wealth_fact
    UNION ALL SELECT 'gross_inflows', 'silver', strftime(flow_date, '%Y%m')::INT FROM gross_inflows
    UNION ALL SELECT 'redemptions', 'silver', strftime(flow_date, '%Y%m')::INT FROM redemptions
    UNION ALL SELECT 'account_events_fact', 'silver', strftime(move_date, '%Y%m')::INT FROM account_events_fact
    UNION ALL SELECT 'benchmark_compounded', 'silver', yyyymm FROM benchmark_compounded
    UNION ALL SELECT 'returns_compounded', 'silver', yyyymm FROM returns_compounded
    UNION ALL SELECT 'effort_index', 'silver', yyyymm FROM effort_index
    UNION ALL SELECT 'survey_fact', 'silver', strftime(delivered_on, '%Y%m')::INT FROM survey_fact
    UNION ALL SELECT 'net_flow_by_adviser', 'gold', strftime(as_of, '%Y%m')::INT FROM net_flow_by_adviser
    UNION ALL SELECT 'net_flow_by_client', 'gold', strftime(as_of, '%Y%m')::INT FROM net_flow_by_client
    UNION ALL SELECT 'wealth_by_client', 'gold', strftime(snap_date, '%Y%m')::INT FROM wealth_by_client
    UNION ALL SELECT 'activations_by_adviser', 'gold', yyyymm FROM activations_by_adviser
    UNION ALL SELECT 'effort_by_adviser', 'gold', yyyymm FROM effort_by_adviser
    UNION ALL SELECT 'nps_by_adviser', 'gold', yyyymm FROM nps_by_adviser
    UNION ALL SELECT 'return_vs_benchmark', 'gold', yyyymm FROM return_vs_benchmark
),
judged AS (
    SELECT table_name, strftime(moment, '%Y%m')::INT AS yyyymm, layer, cutoff, moment < cutoff AS is_expired
    FROM timed JOIN cutoffs USING (layer)
    UNION ALL
    SELECT table_name, yyyymm, layer, cutoff, yyyymm < strftime(cutoff, '%Y%m')::INT
    FROM monthly JOIN cutoffs USING (layer)
)
SELECT table_name, yyyymm, layer, cutoff, count(*) FILTER (is_expired IS NOT TRUE) AS kept_rows,
       count(*) FILTER (is_expired) AS archived_rows
FROM judged GROUP BY ALL
