-- The size of every trusted and reporting table.
SELECT 'calendar_dim' AS table_name, 'silver' AS layer, count(*) AS row_count FROM calendar_dim
UNION ALL SELECT 'client_dim', 'silver', count(*) FROM client_dim
UNION ALL SELECT 'client_profile_history', 'silver', count(*) FROM client_profile_history
UNION ALL SELECT 'wealth_fact', 'silver', count(*) FROM wealth_fact
UNION ALL SELECT 'gross_inflows', 'silver', count(*) FROM gross_inflows
UNION ALL SELECT 'redemptions', 'silver', count(*) FROM redemptions
UNION ALL SELECT 'account_events_fact', 'silver', count(*) FROM account_events_fact
UNION ALL SELECT 'benchmark_compounded', 'silver', count(*) FROM benchmark_compounded
UNION ALL SELECT 'returns_compounded', 'silver', count(*) FROM returns_compounded
UNION ALL SELECT 'effort_index', 'silver', count(*) FROM effort_index
UNION ALL SELECT 'survey_fact', 'silver', count(*) FROM survey_fact
UNION ALL SELECT 'net_flow_by_adviser', 'gold', count(*) FROM net_flow_by_adviser
UNION ALL SELECT 'net_flow_by_client', 'gold', count(*) FROM net_flow_by_client
UNION ALL SELECT 'wealth_by_client', 'gold', count(*) FROM wealth_by_client
UNION ALL SELECT 'activations_by_adviser', 'gold', count(*) FROM activations_by_adviser
UNION ALL SELECT 'effort_by_adviser', 'gold', count(*) FROM effort_by_adviser
UNION ALL SELECT 'nps_by_adviser', 'gold', count(*) FROM nps_by_adviser
UNION ALL SELECT 'return_vs_benchmark', 'gold', count(*) FROM return_vs_benchmark
