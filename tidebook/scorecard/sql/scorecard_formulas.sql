-- SQL cannot run stored formulas, so this spells out those of the current catalogue. Others count as broken.
WITH measured(indicator_code, adviser_code, month_end, realized) AS (
    SELECT 'NET_FLOW', adviser_code, last_day(flow_date), sum(amount)::DECIMAL(38, 5)
    FROM flow_ledger WHERE direction <> 0 GROUP BY ALL
    UNION ALL
    SELECT 'GROSS_IN', adviser_code, last_day(flow_date), sum(amount)::DECIMAL(38, 5)
    FROM flow_ledger WHERE direction = 1 AND amount > 0 GROUP BY ALL
    UNION ALL
    SELECT 'TOP_TICKET', adviser_code, last_day(flow_date), max(amount)
    FROM flow_ledger WHERE channel IN ('ted', 'pix') GROUP BY ALL
    UNION ALL
    SELECT 'BIG_OPENINGS', adviser_code, last_day(move_date), count(client_id)
    FROM account_moves WHERE kind = 'ativacao' AND wealth_band <> 'ate 300k' GROUP BY ALL
    UNION ALL
    SELECT 'LOST_ACCOUNTS', adviser_code, last_day(move_date), count(client_id)
    FROM account_moves WHERE kind = 'evasao' GROUP BY ALL
    UNION ALL
    SELECT 'BIG_CLIENTS', adviser_code, last_day(snap_date), count(DISTINCT client_id)
    FROM client_snapshots WHERE net_wealth > 300000 GROUP BY ALL
    UNION ALL
    SELECT 'IDLE_SHARE', adviser_code, last_day(snap_date),
           (10000000 * count(*) FILTER (is_active IS NOT TRUE) // count(*)) * 0.00001
    FROM client_snapshots GROUP BY ALL
    UNION ALL
    SELECT 'MEAN_WEALTH', adviser_code, last_day(snap_date),
           ((sum(net_wealth) * 100000)::HUGEINT // nullif(count(net_wealth), 0))::DECIMAL(30, 0) * 0.00001
    FROM client_snapshots WHERE is_active GROUP BY ALL
    UNION ALL
    SELECT 'LOYALTY', adviser_code, last_day(answered_on),
           (10000000 * (count(*) FILTER (adviser_score >= 9) - count(*) FILTER (adviser_score < 7))
            // nullif(count(adviser_score), 0)) * 0.00001
    FROM survey_fact GROUP BY ALL
    UNION ALL
    SELECT 'WORST_SCORE', adviser_code, last_day(answered_on), min(adviser_score) FROM survey_fact GROUP BY ALL
)
SELECT indicator_code, adviser_code, strftime(month_end, '%Y%m')::INT AS yyyymm,
       round(realized, 4)::DECIMAL(28, 4) AS realized, false AS has_error
FROM measured WHERE adviser_code IS NOT NULL AND month_end IS NOT NULL
UNION ALL
SELECT indicator_code, NULL, NULL, NULL, true
FROM indicator_dim_merge ANTI JOIN measured USING (indicator_code) WHERE is_active
