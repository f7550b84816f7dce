-- Each file's header cells, held against every earlier file of its feed.
WITH files AS (
    SELECT file_path, arrived_at, feed, handler, [coalesce(h, '') FOR h IN header] AS headers
    FROM file_handlers SEMI JOIN read_extracts USING (file_path, arrived_at)
),
compared AS (
    SELECT *, (SELECT list_distinct(flatten(list(e.headers))) FROM files e
               WHERE e.feed = f.feed AND e.arrived_at::DATE < f.arrived_at::DATE) AS earlier
    FROM files f
),
filled_cells AS (
    SELECT file_path, arrived_at, column_no, count(as_trimmed) AS filled
    FROM (SELECT file_path, arrived_at, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
          FROM read_extracts) LEFT JOIN parse_cells USING (cell)
    GROUP BY ALL
)
SELECT file_path, arrived_at, column_no::INT AS column_no, headers[column_no] AS header, feed,
       CASE WHEN list_position(headers, header) < column_no THEN 'doubled'
            WHEN NOT list_contains(earlier, header) THEN 'new' ELSE 'known' END AS status,
       filled, filled = 0 AND handler = 'generic' AS is_dropped
FROM compared JOIN filled_cells USING (file_path, arrived_at)
UNION ALL
SELECT file_path, arrived_at, 0, unnest([h FOR h IN earlier IF NOT list_contains(headers, h)]), feed,
       'missing', 0, false
FROM compared
