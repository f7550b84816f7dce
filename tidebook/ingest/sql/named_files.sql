-- One row per dropped file, with what its name says and its header.
WITH files AS (
    SELECT DISTINCT file_path, arrived_at, string_split(file_path, '/')[-1] AS file_name FROM drop_files
),
named AS (
    SELECT *, try_cast(regexp_extract(file_name, '_(\d{4}-\d\d-\d\d)\.(csv|json)$', 1) AS DATE) AS file_date,
           regexp_full_match(file_name, 'cdi_.{10}\.json') AND file_date IS NOT NULL AS is_rate_file,
           CASE WHEN is_rate_file THEN 'cdi'
                WHEN ends_with(file_name, '_acumulado.csv') OR ends_with(file_name, '.csv') AND file_date IS NOT NULL
                THEN nullif(lower(regexp_replace(file_name, '_[^_]*$', '')), '') END AS feed,
           if(starts_with(feed, 'nps_'), 3, 1) AS header_no
    FROM files
)
SELECT n.*, cells AS header
FROM named n
LEFT JOIN drop_files d ON d.file_path = n.file_path AND d.arrived_at = n.arrived_at AND line_no = header_no
