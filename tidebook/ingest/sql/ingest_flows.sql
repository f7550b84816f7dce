-- The ledger after its restated months are replaced.
WITH typed AS (
    SELECT under['Cód do Cliente'].id AS client_id, under['Data'].day AS flow_date,
           under['Assessor'].txt AS adviser_code, under['Tipo de Captação'].txt AS channel,
           CASE under['Aux'].txt WHEN 'c' THEN 1 WHEN 'd' THEN -1 ELSE 0 END AS direction,
           under['Captação'].num::DECIMAL(18, 2) AS amount, loaded_at
    FROM parsed_lines WHERE feed = 'captacao'
),
delivered AS (
    SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY loaded_at::DATE = max(loaded_at::DATE) OVER (PARTITION BY last_day(flow_date))
)
SELECT * FROM delivered
UNION ALL
SELECT * FROM flow_ledger WHERE last_day(flow_date) NOT IN (SELECT last_day(flow_date) FROM delivered)
