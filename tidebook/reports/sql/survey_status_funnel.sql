-- Delivered surveys per month and status.
WITH counts AS (
    SELECT strftime(delivered_on, '%Y%m')::INT AS yyyymm, status, count(*) AS surveys
    FROM survey_fact WHERE delivered_on IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * surveys / sum(surveys) OVER (PARTITION BY yyyymm) AS share_pct FROM counts
