-- Every version of each indicator, weight and target. Who loaded it cannot be told from the tables.
WITH accepted AS (
    SELECT 'indicators' AS table_name, '*' AS crm_id, indicator_code, '*' AS period, loaded_at,
           ['aggregation', 'category', 'formula', 'indicator_name', 'indicator_type', 'is_active', 'is_inverted',
            'source_table', 'unit'] AS names,
           [coalesce(upper(aggregation), 'SUM'), coalesce(category, 'OUTROS'), formula, indicator_name, indicator_type,
            is_active::VARCHAR, is_inverted::VARCHAR,
            coalesce([t FOR t IN ['flow_ledger', 'survey_fact', 'account_moves', 'client_snapshots']
                      IF contains(lower(formula), t)][1], 'custom'), unit] AS texts
    FROM indicator_sheet_load
    UNION ALL
    SELECT 'assignments', crm_id, indicator_code, quarter, loaded_at, ['weight'], [weight::VARCHAR]
    FROM assignments_scd2
    UNION ALL
    SELECT 'targets', crm_id, indicator_code, strftime(period_start, '%Y-%m'), loaded_at,
           ['minimum_value', 'stretch_value', 'target_value'], [minimum_value, stretch_value, target_value]::VARCHAR[]
    FROM target_sheet_load
    WHERE len(errors) = 0 AND crm_id IN (SELECT crm_id FROM people)
      AND indicator_code IN (SELECT indicator_code FROM indicator_dim_merge WHERE is_active)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY crm_id, indicator_code, period_start, loaded_at)
),
changes AS (
    SELECT *, [i FOR i IN generate_series(1, len(names))
               IF previous IS NULL OR previous[i] IS DISTINCT FROM texts[i]] AS places
    FROM (SELECT *, lag(texts) OVER (PARTITION BY table_name, crm_id, indicator_code, period
                                    ORDER BY loaded_at) AS previous FROM accepted)
)
SELECT table_name, crm_id, indicator_code, period, (row_number() OVER versions)::INT AS version,
       if(previous IS NULL, 'I', 'U') AS operation, loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to,
       list_select(names, places) AS changed_columns, coalesce(list_select(previous, places), []) AS old_values,
       list_select(texts, places) AS new_values
FROM changes
WHERE len(places) > 0
WINDOW versions AS (PARTITION BY table_name, crm_id, indicator_code, period ORDER BY loaded_at)
