-- Clients won and lost per adviser and month.
WITH sides AS (
    SELECT adviser_code AS code, 'in' AS way, * FROM transfer_requests
    UNION ALL SELECT origin_code, 'out', * FROM transfer_requests
)
SELECT code AS adviser_code, yyyymm, count(*) FILTER (way = 'in') AS requests_in,
       count(*) FILTER (way = 'out') AS requests_out, count(*) FILTER (way = 'in' AND outcome = 'concluido') AS won,
       count(*) FILTER (way = 'out' AND outcome = 'concluido') AS lost, won - lost AS balance,
       100 * won / nullif(requests_in, 0) AS approval_pct,
       avg(move_date - requested_on) FILTER (way = 'in' AND outcome = 'concluido') AS mean_days
FROM sides WHERE code <> '' AND yyyymm IS NOT NULL GROUP BY code, yyyymm
