-- One benchmark rate per day, from the first file that has it.
WITH entries AS (
    SELECT file_path, arrived_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM rate_files
),
texts AS (SELECT *, entry ->> 'data' AS day_text, trim(entry ->> 'valor') AS rate_text FROM entries)
SELECT try_strptime(day_text, '%d/%m/%Y')::DATE AS rate_date,
       try_cast(replace(rate_text, ',', '.') AS DECIMAL(18, 8)) AS rate_pct, arrived_at AS loaded_at
FROM texts
WHERE regexp_full_match(day_text, '\d\d/\d\d/\d{4}') AND regexp_full_match(rate_text, '-?\d+([.,]\d+)?')
  AND rate_date IS NOT NULL AND rate_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY arrived_at, file_path, entry_no DESC) = 1
