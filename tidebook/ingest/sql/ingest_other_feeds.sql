-- The filled cells of the undeclared feeds.
WITH placed AS (
    SELECT file_path, arrived_at, line_no, generate_subscripts(cells, 1)::INT AS column_no, e.feed,
           unnest(h.header) AS header, unnest(cells) AS cell
    FROM read_extracts e JOIN file_handlers h USING (file_path, arrived_at)
    WHERE handler = 'generic'
)
SELECT file_path, arrived_at, line_no, column_no, feed, header, as_trimmed AS cell_value
FROM placed JOIN parse_cells USING (cell)
WHERE as_trimmed IS NOT NULL
