-- Advisers ranked by monthly effort.
SELECT adviser_code, yyyymm, effort, rank() OVER (PARTITION BY yyyymm ORDER BY effort DESC) AS place,
       (effort - lag(effort) OVER (PARTITION BY adviser_code ORDER BY yyyymm))::DECIMAL(19, 6) AS effort_change,
       avg(effort::DOUBLE) OVER (PARTITION BY yyyymm) AS month_mean
FROM ingest_effort
