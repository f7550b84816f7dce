-- Ids that point at nothing, per foreign key.
WITH facts AS (
    SELECT 'flow_ledger' AS table_name, client_id::VARCHAR AS client_id, adviser_code FROM flow_ledger
    UNION ALL SELECT 'account_moves', client_id, nullif(adviser_code, '') FROM account_moves
    UNION ALL SELECT 'client_register', client_id, adviser_code FROM client_register
    UNION ALL SELECT 'holdings', client_id, adviser_code FROM holdings
    UNION ALL SELECT 'survey_records', client_id, adviser_code FROM survey_records
),
used AS (
    SELECT * FROM facts UNPIVOT INCLUDE NULLS (id FOR column_name IN (client_id, adviser_code))
    UNION ALL SELECT 'account_moves', 'origin_code', nullif(origin_code, '') FROM account_moves
    UNION ALL SELECT 'client_snapshots', 'adviser_code', adviser_code FROM client_snapshots
    UNION ALL SELECT 'monthly_returns', 'client_id', client_id FROM monthly_returns
    UNION ALL SELECT 'processing_log', 'crm_id', crm_id FROM processing_log
    UNION ALL SELECT 'goal_sheets', 'crm_id', nullif(upper(trim(crm_id, ' ')), '') FROM goal_sheets
    UNION ALL
    SELECT 'goal_sheets', 'indicator_code', nullif(replace(upper(trim(indicator_code, ' ')), ' ', '_'), '')
    FROM goal_sheets
    UNION ALL SELECT 'org_units', 'parent_id', parent_id FROM org_units
    UNION ALL SELECT 'org_units', 'leader_crm_id', leader_crm_id FROM org_units
    UNION ALL SELECT 'org_units', 'crm_id', unnest(members).crm_id FROM org_units
),
known(column_name, id, is_known) AS (
    SELECT 'client_id', client_id::VARCHAR, true FROM client_snapshots
    UNION SELECT unnest(['adviser_code', 'origin_code']), adviser_code, true FROM people
    UNION SELECT 'indicator_code', replace(upper(trim(indicator_code, ' ')), ' ', '_'), true FROM indicator_sheet
    UNION SELECT 'parent_id', unit_id, true FROM org_units
    UNION SELECT unnest(['leader_crm_id', 'crm_id']), crm_id, true FROM people
)
SELECT table_name, column_name, count(id) FILTER (is_known IS NULL) AS dangling_rows,
       count(DISTINCT id) FILTER (is_known IS NULL) AS dangling_values
FROM used LEFT JOIN known USING (column_name, id) GROUP BY ALL
