-- Filled date cells that are no dates.
SELECT column_name, bad_value, count(*) AS occurrences, min(row_id) AS first_row_id
FROM goal_sheets UNPIVOT (bad_value FOR column_name IN (valid_from, valid_to, period_start))
WHERE trim(bad_value, ' ') <> ''
  AND try_cast(regexp_extract(bad_value, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
GROUP BY ALL
