-- The data lines of the dropped CSV files.
WITH body AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, arrived_at ORDER BY line_no DESC) AS from_end
    FROM drop_files JOIN named_files USING (file_path, arrived_at)
    WHERE feed IS NOT NULL AND NOT is_rate_file AND header IS NOT NULL AND line_no > header_no
      AND NOT (starts_with(feed, 'contas_') AND len([c FOR c IN cells IF c ILIKE '%filtros aplicados:%']) > 0)
)
SELECT file_path, arrived_at, line_no, feed, file_date,
       [nullif(cells[i], '') FOR i IN generate_series(1, len(header))] AS cells
FROM body
WHERE (from_end > 2 OR NOT (starts_with(feed, 'contas_') OR starts_with(feed, 'oi_') OR feed = 'iea'))
  AND len([c FOR c IN body.cells IF regexp_matches(c, '[^\s\v\x85\p{Z}]')]) > 0
