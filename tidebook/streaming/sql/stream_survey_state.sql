-- Streaming the exports gives the same surveys as reading them at once.
SELECT survey_id, client_id, adviser_code, delivered_on, answered_on, status, adviser_score, adviser_class
FROM survey_fact
