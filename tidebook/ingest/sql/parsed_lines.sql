-- Data lines with `under`: a map from header to parsed cell. A header's second occurrence ends in '#2'.
-- The extra title keeps the lines of a file whose header is empty.
WITH placed AS (
    SELECT file_path, arrived_at, line_no, e.feed, e.file_date, header, unnest(header || ['']) AS title,
           unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no
    FROM read_extracts e JOIN named_files USING (file_path, arrived_at)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, arrived_at, line_no, title ORDER BY column_no) AS nth
    FROM placed
)
SELECT file_path, arrived_at AS loaded_at, line_no, feed, file_date, header,
       map_from_entries(list((title || if(nth = 1, '', '#' || nth), {
           'trimmed': as_trimmed, 'txt': as_text, 'code': as_code, 'id': as_id, 'day': as_date,
           'num': CASE WHEN as_number IS NOT NULL THEN replace(as_trimmed, ',', '.') END,
           'money': as_money, 'flag': as_flag})) FILTER (title IS NOT NULL)) AS under
FROM numbered LEFT JOIN parse_cells USING (cell)
GROUP BY ALL
