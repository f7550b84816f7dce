-- Consents and capture potential per adviser and month.
SELECT adviser_code, yyyymm, count(granted_on) AS consents,
       (sum(count(granted_on)) OVER (PARTITION BY adviser_code ORDER BY yyyymm))::BIGINT AS consents_to_date,
       count(DISTINCT client_id) FILTER (status = 'recebido') AS clients,
       coalesce(sum(auc::DOUBLE * (1 - sow)) FILTER (status = 'recebido'), 0) AS potential,
       avg(sow::DOUBLE) FILTER (status = 'recebido') AS mean_sow
FROM ingest_consents GROUP BY adviser_code, yyyymm
