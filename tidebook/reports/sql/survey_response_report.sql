-- Survey behaviour per adviser.
SELECT adviser_code, count(*) AS surveys, count(answered_on) AS answered, 100 * answered / surveys AS response_pct,
       avg(answered_on - delivered_on) AS mean_days, min(answered_on - delivered_on)::INT AS min_days,
       max(answered_on - delivered_on)::INT AS max_days,
       avg(CASE adviser_class WHEN 'Promotor' THEN 100 WHEN 'Neutro' THEN 0 WHEN 'Detrator' THEN -100 END)
           AS pooled_nps,
       count(*) FILTER (adviser_class = 'Detrator' AND length(rtrim(remark, ' ')) > 10) AS complaints
FROM survey_fact WHERE adviser_code IS NOT NULL GROUP BY adviser_code
