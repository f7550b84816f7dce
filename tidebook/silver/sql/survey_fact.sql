-- The latest send and the latest answer of each survey, side by side.
WITH latest AS (
    SELECT * FROM survey_records
    WHERE survey_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY survey_id, side
        ORDER BY loaded_at DESC, client_id DESC, adviser_code DESC, delivered_on DESC, answered_on DESC,
                 status DESC, opened DESC, opened_at DESC, adviser_score DESC, firm_score DESC,
                 would_recommend DESC, reason DESC, remark DESC) = 1
)
SELECT survey_id, coalesce(a.client_id, s.client_id) AS client_id,
       coalesce(a.adviser_code, s.adviser_code) AS adviser_code, s.delivered_on,
       coalesce(a.answered_on, s.answered_on) AS answered_on, s.status, s.opened, a.adviser_score, a.firm_score,
       CASE WHEN a.adviser_score >= 9 THEN 'Promotor' WHEN a.adviser_score >= 7 THEN 'Neutro'
            WHEN a.adviser_score >= 0 THEN 'Detrator' END AS adviser_class,
       CASE WHEN a.firm_score >= 9 THEN 'Promotor' WHEN a.firm_score >= 7 THEN 'Neutro'
            WHEN a.firm_score >= 0 THEN 'Detrator' END AS firm_class,
       a.would_recommend, a.reason, a.remark
FROM (SELECT * FROM latest WHERE side = 'send') s
FULL JOIN (SELECT * FROM latest WHERE side = 'answer') a USING (survey_id)
