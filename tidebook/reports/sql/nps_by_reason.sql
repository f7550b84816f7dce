-- The pooled score of each reason.
SELECT reason, count(*) AS answers, count(DISTINCT adviser_code) AS advisers,
       avg(CASE adviser_class WHEN 'Promotor' THEN 100 WHEN 'Neutro' THEN 0 WHEN 'Detrator' THEN -100 END)
           AS pooled_nps
FROM survey_fact WHERE reason IS NOT NULL GROUP BY reason
