-- The four monthly ranks of every achievement.
WITH placed AS (
    SELECT crm_id, adviser_level,
           (SELECT arg_min(unit_id, precedence) FROM unit_spells u
            WHERE u.crm_id = p.crm_id AND left_on = DATE '9999-12-31') AS unit_id
    FROM people p
),
results AS (
    SELECT crm_id, indicator_code, yyyymm, achievement,
           rank() OVER (PARTITION BY yyyymm, indicator_code ORDER BY achievement DESC) AS rank_indicator,
           count(*) OVER (PARTITION BY yyyymm, indicator_code) AS participants,
           rank() OVER (PARTITION BY yyyymm, indicator_code, unit_id ORDER BY achievement DESC) AS rank_team
    FROM scorecard JOIN placed USING (crm_id) WHERE achievement IS NOT NULL
),
scores AS (
    SELECT crm_id, yyyymm, rank() OVER (PARTITION BY yyyymm ORDER BY score DESC) AS rank_overall,
           rank() OVER (PARTITION BY yyyymm, adviser_level ORDER BY score DESC) AS rank_level
    FROM scorecard_score JOIN placed USING (crm_id)
)
SELECT *, rank_indicator || '/' || participants AS place,
       CASE WHEN rank_indicator <= 3 THEN 'TOP 3' WHEN rank_indicator <= 10 THEN 'TOP 10'
            WHEN rank_indicator <= (participants + 3) // 4 THEN 'PRIMEIRO QUARTIL'
            WHEN rank_indicator <= (participants + 1) // 2 THEN 'SEGUNDO QUARTIL'
            WHEN rank_indicator <= (3 * participants + 3) // 4 THEN 'TERCEIRO QUARTIL'
            ELSE 'QUARTO QUARTIL' END AS tier
FROM results LEFT JOIN scores USING (crm_id, yyyymm)
