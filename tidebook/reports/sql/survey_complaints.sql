-- Detractors who wrote a remark.
SELECT survey_id, client_id, adviser_code, answered_on, adviser_score, reason, remark
FROM survey_fact WHERE adviser_score >= 0 AND adviser_score < 7 AND length(rtrim(remark, ' ')) > 10
