-- The typed catalogue loads, with what changed in each.
WITH typed AS (
    SELECT replace(upper(nullif(trim(indicator_code, ' '), '')), ' ', '_') AS indicator_code, loaded_at,
           nullif(trim(indicator_name, ' '), '') AS indicator_name,
           CASE WHEN notes ILIKE '%card%' THEN 'CARD' WHEN notes ILIKE '%gatilho%' THEN 'GATILHO'
                WHEN notes ILIKE '%ppi%' THEN 'PPI' ELSE 'KPI' END AS indicator_type,
           nullif(trim(category, ' '), '') AS category, nullif(trim(unit, ' '), '') AS unit,
           nullif(trim(aggregation, ' '), '') AS aggregation, nullif(trim(formula, ' '), '') AS formula,
           coalesce(upper(trim(is_inverted, ' ')) IN ('TRUE', '1', 'SIM', 'YES'), false) AS is_inverted,
           coalesce(upper(trim(is_active, ' ')) IN ('TRUE', '1', 'SIM', 'YES'), false) AS is_active, row_id
    FROM indicator_sheet
),
kept AS (
    SELECT * EXCLUDE (row_id),
           (indicator_name, category, unit, aggregation, formula, is_inverted, is_active) AS compared
    FROM typed WHERE indicator_code IS NOT NULL AND indicator_name IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY indicator_code, loaded_at)
)
SELECT * EXCLUDE (compared),
       CASE WHEN row_number() OVER history = 1 THEN 'new'
            WHEN compared IS DISTINCT FROM lag(compared) OVER history THEN 'changed'
            ELSE 'same' END AS change_kind
FROM kept WINDOW history AS (PARTITION BY indicator_code ORDER BY loaded_at)
