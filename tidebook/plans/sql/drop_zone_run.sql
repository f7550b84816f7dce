-- The outcome of every dropped file.
WITH counted AS (
    SELECT file_path, arrived_at, feed, handler, is_rate_file, entries,
           coalesce(len(entries), data_lines, 0) AS rows_read,
           (file_path, arrived_at) IN (SELECT (file_path, loaded_at) FROM refused_headers) AS is_refused
    FROM file_handlers
    LEFT JOIN rate_files USING (file_path, arrived_at)
    LEFT JOIN (SELECT file_path, arrived_at, count(*) AS data_lines FROM read_extracts GROUP BY ALL)
        USING (file_path, arrived_at)
)
SELECT file_path, arrived_at, feed, handler,
       CASE WHEN feed IS NULL THEN 'bad_name' WHEN is_rate_file AND entries IS NULL THEN 'unreadable'
            WHEN rows_read = 0 THEN 'empty' WHEN is_refused THEN 'bad_columns' ELSE 'loaded' END AS status,
       rows_read
FROM counted
