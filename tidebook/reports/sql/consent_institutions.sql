-- Capture potential per competitor and month.
SELECT institution, yyyymm, count(DISTINCT client_id) AS clients, sum(auc::DOUBLE * (1 - sow)) AS potential,
       avg(sow::DOUBLE) AS mean_sow
FROM ingest_consents WHERE status = 'recebido' AND institution <> '' GROUP BY ALL
