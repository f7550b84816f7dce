-- Repeated business keys.
WITH keyed(table_name, key_values, whole_row) AS (
    SELECT 'client_snapshots', [client_id::VARCHAR, snap_date::VARCHAR], to_json(t) FROM client_snapshots t
    UNION ALL SELECT 'client_register', [client_id::VARCHAR], to_json(t) FROM client_register t
    UNION ALL SELECT 'monthly_returns', [client_id, ret_year, ret_month]::VARCHAR[], to_json(t) FROM monthly_returns t
    UNION ALL SELECT 'survey_records', [side, survey_id], to_json(t) FROM survey_records t
    UNION ALL SELECT 'people', [adviser_code], to_json(t) FROM people t
)
SELECT table_name, key_values, count(*) AS copies, count(DISTINCT whole_row) AS versions
FROM keyed WHERE list_count(key_values) = len(key_values)
GROUP BY ALL HAVING copies > 1
