-- Each month's close. The repair changes only weights, so of the findings only V02 can change and V07 goes.
WITH cards AS (
    SELECT yyyymm, count(DISTINCT crm_id) AS people, count(*) AS calculations, count(*) FILTER (has_error) AS failed
    FROM scorecard GROUP BY ALL
),
people_months AS (
    SELECT yyyymm, bool_or(was_fixed) AS was_fixed, sum(weight) <> 100 AS still_off
    FROM scorecard_autofix GROUP BY yyyymm, crm_id
),
repairs AS (
    SELECT yyyymm, count(*) FILTER (was_fixed) AS people_fixed, count(*) FILTER (still_off) AS still_off
    FROM people_months GROUP BY ALL
),
findings AS (
    SELECT yyyymm, count(*) FILTER (severity = 'ERROR') AS errors_found,
           count(*) FILTER (severity = 'ERROR' AND check_id <> 'V02') AS lasting_errors,
           count(*) FILTER (severity = 'WARNING' AND check_id <> 'V07') AS warnings_left
    FROM scorecard_validation GROUP BY ALL
),
months AS (
    SELECT coalesce(COLUMNS(*), 0)
    FROM (SELECT * FROM cards FULL JOIN findings USING (yyyymm) LEFT JOIN repairs USING (yyyymm))
)
SELECT yyyymm, people, calculations, failed, errors_found, people_fixed, lasting_errors + still_off AS errors_left,
       warnings_left, CASE WHEN errors_left > 0 THEN 1 WHEN warnings_left > 0 THEN 2 ELSE 0 END AS exit_code,
       exit_code <> 1 AS is_published
FROM months
