-- The lines of hand-kept sheets before the first five empty lines in a row.
WITH marked AS (
    SELECT file_path, arrived_at, line_no, cells, len(header) AS width,
           NOT coalesce(regexp_matches(cells[1], '[^\s\v\x85\p{Z}]'), false) AS is_empty
    FROM drop_files JOIN named_files USING (file_path, arrived_at)
    WHERE starts_with(file_name, 'planilha_') AND header IS NOT NULL AND line_no > 1
),
runs AS (
    SELECT *, count(*) FILTER (is_empty)
                  OVER (PARTITION BY file_path, arrived_at ORDER BY line_no ROWS 4 PRECEDING) AS empty_of_five
    FROM marked
)
SELECT file_path, arrived_at, line_no, [coalesce(cells[i], '') FOR i IN generate_series(1, width)] AS cells
FROM runs
QUALIFY NOT is_empty AND max(empty_of_five) OVER (PARTITION BY file_path, arrived_at ORDER BY line_no) < 5
