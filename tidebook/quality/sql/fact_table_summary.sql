-- Size, date range and completeness of the trusted facts.
WITH facts(table_name, client_id, adviser_code, dated) AS (
    SELECT 'gross_inflows', client_id, adviser_code, flow_date FROM gross_inflows
    UNION ALL SELECT 'redemptions', client_id, adviser_code, flow_date FROM redemptions
    UNION ALL SELECT 'account_events_fact', client_id, adviser_code, move_date FROM account_events_fact
    UNION ALL SELECT 'wealth_fact', client_id, adviser_code, snap_date FROM wealth_fact
    UNION ALL SELECT 'survey_fact', client_id, adviser_code, delivered_on FROM survey_fact
    UNION ALL SELECT 'client_profile_history', client_id, adviser_code, snap_date FROM client_profile_history
    UNION ALL
    SELECT 'returns_compounded', client_id, '', make_date(yyyymm // 100, yyyymm % 100, 1) FROM returns_compounded
    UNION ALL SELECT 'effort_index', 0, adviser_code, make_date(yyyymm // 100, yyyymm % 100, 1) FROM effort_index
    UNION ALL SELECT 'benchmark_compounded', 0, '', rate_date FROM benchmark_compounded
)
SELECT table_name, count(*) AS row_count,
       if(table_name IN ('effort_index', 'benchmark_compounded'), NULL, count(DISTINCT client_id)) AS clients,
       min(dated) AS first_date, max(dated) AS last_date,
       100 * count(client_id || adviser_code || dated) / count(*) AS complete_pct
FROM facts GROUP BY table_name
