-- Validations per day, and per mode for the thirty days before 2025-07-15.
WITH validations AS (
    SELECT upper(trim(processing_type, ' ')) AS mode, upper(trim(status, ' ')) AS outcome, start_time::DATE AS day,
           duration_seconds
    FROM processing_log WHERE mode LIKE 'VALIDATION%'
),
scoped AS (
    SELECT 'day' AS scope, day AS validation_date, NULL::VARCHAR AS processing_type, * FROM validations
    UNION ALL SELECT 'mode', NULL, mode, * FROM validations WHERE day >= DATE '2025-06-15'
)
SELECT scope, validation_date, processing_type, count(*) AS validations,
       count(*) FILTER (outcome = 'SUCCESS') AS successful, count(*) FILTER (outcome = 'WARNING') AS warned,
       count(*) FILTER (outcome = 'ERROR') AS failed, avg(duration_seconds) AS mean_seconds,
       min(duration_seconds) AS min_seconds, max(duration_seconds) AS max_seconds
FROM scoped GROUP BY ALL
