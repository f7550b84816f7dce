-- The audit of every load of the three goal sheets.
WITH marked AS (
    SELECT 'indicators' AS sheet, loaded_at,
           coalesce(trim(indicator_code, ' '), '') = '' OR coalesce(trim(indicator_name, ' '), '') = '' AS is_faulty
    FROM indicator_sheet
    UNION ALL SELECT 'assignments', loaded_at, len(errors) > 0 FROM assignment_sheet_load
    UNION ALL SELECT 'targets', loaded_at, len(errors) > 0 FROM target_sheet_load
)
SELECT sheet, loaded_at, count(*) AS rows_read, count(*) FILTER (is_faulty) AS rows_faulty,
       CASE WHEN bool_and(is_faulty) THEN 'ERROR' WHEN bool_or(is_faulty) THEN 'WARNING' ELSE 'SUCCESS'
       END AS status
FROM marked GROUP BY sheet, loaded_at
