-- The outcome of each month's transfer requests.
SELECT yyyymm, count(*) AS requests, count(*) FILTER (outcome = 'concluido') AS completed,
       count(*) FILTER (outcome = 'rejeitada') AS rejected, count(*) FILTER (outcome = 'pendente') AS pending,
       100 * completed / requests AS approval_pct,
       avg(move_date - requested_on) FILTER (outcome = 'concluido') AS mean_days
FROM transfer_requests WHERE yyyymm IS NOT NULL GROUP BY yyyymm
