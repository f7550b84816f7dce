-- The account events after each restated month of each kind is replaced.
WITH delivered AS (
    SELECT under['Conta'].id AS client_id,
           CASE feed WHEN 'contas_a' THEN 'ativacao' WHEN 'contas_h' THEN 'habilitacao'
                     WHEN 'contas_e' THEN 'evasao' ELSE 'desconhecido' END AS kind,
           under['Data'].day AS move_date, under['Assessor'].code AS adviser_code,
           under['Faixa'].txt AS wealth_band, loaded_at
    FROM parsed_lines
    WHERE starts_with(feed, 'contas_') AND client_id IS NOT NULL AND move_date IS NOT NULL
      AND adviser_code IS NOT NULL
    QUALIFY loaded_at::DATE = max(loaded_at::DATE) OVER (PARTITION BY kind, last_day(move_date))
)
SELECT * FROM delivered
UNION ALL
SELECT client_id, kind, move_date, adviser_code, wealth_band, loaded_at
FROM account_moves m
WHERE kind <> 'transferencia' AND NOT EXISTS (
    SELECT 1 FROM delivered d WHERE d.kind = m.kind AND last_day(d.move_date) = last_day(m.move_date))
