-- The indicator dimension after all catalogue loads.
WITH defaulted AS (
    SELECT indicator_code, indicator_name, indicator_type, coalesce(category, 'OUTROS') AS category, unit,
           coalesce(upper(aggregation), 'SUM') AS aggregation, formula,
           coalesce([t FOR t IN ['flow_ledger', 'survey_fact', 'account_moves', 'client_snapshots']
                     IF contains(lower(formula), t)][1], 'custom') AS source_table,
           is_inverted, is_active, loaded_at
    FROM indicator_sheet_load
),
versions AS (
    SELECT *, (indicator_name, indicator_type, category, unit, aggregation, formula, source_table, is_inverted,
               is_active) AS compared
    FROM defaulted
    QUALIFY compared IS DISTINCT FROM lag(compared) OVER (PARTITION BY indicator_code ORDER BY loaded_at)
)
SELECT * EXCLUDE (loaded_at, compared), (count(*) OVER code)::INT AS version,
       min(loaded_at) OVER code AS created_at, loaded_at AS modified_at
FROM versions
WINDOW code AS (PARTITION BY indicator_code)
QUALIFY loaded_at = max(loaded_at) OVER code
