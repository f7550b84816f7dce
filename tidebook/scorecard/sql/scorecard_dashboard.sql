-- The flat dashboard table.
SELECT crm_id, indicator_code, yyyymm, person_name,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][yyyymm % 100] || '/' || yyyymm // 100 AS period_label,
       yyyymm = max(yyyymm) OVER () AS is_current_period,
       date_diff('month', started_on, make_date(yyyymm // 100, yyyymm % 100, 1))::INT AS tenure_months,
       realized, lag(realized, 1) OVER series AS realized_prev, lag(realized, 12) OVER series AS realized_prev_12,
       achievement, score, count(*) FILTER (has_error) OVER (PARTITION BY crm_id, yyyymm) AS error_count
FROM scorecard JOIN people USING (crm_id) LEFT JOIN scorecard_score USING (crm_id, yyyymm)
WINDOW series AS (PARTITION BY crm_id, indicator_code ORDER BY yyyymm)
