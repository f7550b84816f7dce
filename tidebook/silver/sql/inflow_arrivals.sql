-- Gross inflows, each with the time at which its source row was loaded.
WITH classed AS (
    SELECT m.*,
           CASE WHEN abs(move_date - signed_up) <= 30 THEN 'nova conta'
                WHEN coalesce(origin_code, '') = '' THEN 'transferencia de escritorio' END AS transfer_type
    FROM account_moves m
    JOIN (SELECT client_id, min(signup_date) AS signed_up FROM client_snapshots GROUP BY 1) USING (client_id)
    WHERE kind = 'transferencia' AND lower(trim(status, ' ')) = 'concluido' AND move_date IS NOT NULL
      AND adviser_code <> '' AND signed_up IS NOT NULL
),
valued AS (
    SELECT *, (SELECT round(net_wealth, 2) FROM daily_snapshots s
               WHERE s.client_id = t.client_id AND (transfer_type = 'nova conta' OR snap_date >= move_date)
               ORDER BY snap_date LIMIT 1)::DECIMAL(18, 2) AS worth
    FROM classed t WHERE transfer_type IS NOT NULL
)
SELECT client_id, flow_date, adviser_code, channel AS origin, 'N/A' AS transfer_type, amount AS cash_amount,
       0::DECIMAL(18, 2) AS transfer_amount, amount AS total_amount, loaded_at
FROM flow_ledger WHERE direction = 1 AND amount > 0
UNION ALL
SELECT client_id, move_date, adviser_code, 'Transferência', transfer_type, 0, worth, worth, loaded_at
FROM valued WHERE worth > 0
