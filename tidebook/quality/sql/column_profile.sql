-- Counts for every column of three landed tables.
WITH stacked AS (
    SELECT 'client_snapshots' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM client_snapshots)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'client_register', * FROM (SELECT COLUMNS(*)::VARCHAR FROM client_register)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'goal_sheets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM goal_sheets)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS total_rows, count(DISTINCT cell) AS distinct_values,
       count(*) - count(cell) AS null_rows, count(*) FILTER (trim(cell, ' ') = '') AS empty_rows,
       100 * null_rows / total_rows AS null_pct
FROM stacked GROUP BY table_name, column_name
