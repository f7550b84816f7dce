-- Total scores with class and percentile.
WITH totals AS (
    SELECT crm_id, yyyymm, coalesce(sum(weighted), 0)::DECIMAL(15, 2) AS score,
           sum(weight)::DECIMAL(28, 2) AS weight_sum, count(*) AS cards,
           count(*) FILTER (status = 'SUPERADO') AS exceeded, count(*) FILTER (status = 'ATINGIDO') AS reached,
           avg(achievement::DOUBLE) AS mean_achievement, max(achievement) - min(achievement) AS spread
    FROM scorecard WHERE indicator_type = 'CARD' AND NOT has_error
    GROUP BY crm_id, yyyymm HAVING sum(weight) >= 99
)
SELECT crm_id, yyyymm, score,
       CASE WHEN score >= 120 THEN 'EXCELENTE' WHEN score >= 100 THEN 'BOM' WHEN score >= 80 THEN 'REGULAR'
            ELSE 'ABAIXO' END AS score_class,
       100 * percent_rank() OVER (PARTITION BY yyyymm ORDER BY score) AS percentile,
       weight_sum, cards, exceeded, reached, mean_achievement, spread
FROM totals
