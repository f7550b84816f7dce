-- Moving means, growth and trend. Six times a mean of up to three values is exact.
WITH moving AS (
    SELECT *, avg(realized::DOUBLE) OVER (series ROWS 2 PRECEDING) AS mean_3,
           avg(realized::DOUBLE) OVER (series ROWS 11 PRECEDING) AS mean_12,
           sum(realized) OVER (series ROWS 2 PRECEDING)
               * (6 // nullif(count(realized) OVER (series ROWS 2 PRECEDING), 0)) AS six_means,
           lag(realized, 1) OVER series AS base_1, lag(realized, 12) OVER series AS base_12
    FROM scorecard WINDOW series AS (PARTITION BY crm_id, indicator_code ORDER BY yyyymm)
)
SELECT crm_id, indicator_code, yyyymm, realized, mean_3, mean_12,
       CASE WHEN base_1 > 0 THEN 100 * (realized - base_1)::DOUBLE / base_1::DOUBLE END AS mom_pct,
       CASE WHEN base_12 > 0 THEN 100 * (realized - base_12)::DOUBLE / base_12::DOUBLE END AS yoy_pct,
       CASE sign(six_means - lag(six_means) OVER (PARTITION BY crm_id, indicator_code ORDER BY yyyymm))
            WHEN 1 THEN 'CRESCENTE' WHEN -1 THEN 'DECRESCENTE' WHEN 0 THEN 'ESTAVEL' END AS trend,
       CASE WHEN realized IS NOT NULL
            THEN rank() OVER (PARTITION BY crm_id, indicator_code ORDER BY realized DESC) END AS history_rank
FROM moving
