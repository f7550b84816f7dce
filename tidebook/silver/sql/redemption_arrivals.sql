-- Redemptions, each with the time at which its source row was loaded.
WITH valued AS (
    SELECT *, (SELECT -round(net_wealth, 2) FROM daily_snapshots s
               WHERE s.client_id = t.client_id AND snap_date <= move_date
               ORDER BY snap_date DESC LIMIT 1)::DECIMAL(18, 2) AS worth
    FROM account_moves t
    WHERE kind = 'transferencia' AND lower(trim(status, ' ')) = 'concluido'
      AND origin_code <> '' AND coalesce(adviser_code, '') = ''
)
SELECT client_id, flow_date, adviser_code, channel AS origin, 'N/A' AS transfer_type, amount AS cash_amount,
       0::DECIMAL(18, 2) AS transfer_amount, amount AS total_amount, loaded_at
FROM flow_ledger WHERE direction = -1 AND amount < 0
UNION ALL
SELECT client_id, move_date, origin_code, 'Transferência', 'saída', 0, worth, worth, loaded_at
FROM valued WHERE worth < 0
