-- Mean effort per month.
SELECT yyyymm, count(*) AS advisers, avg(effort::DOUBLE) AS mean_effort,
       avg(prospecting::DOUBLE) AS mean_prospecting, avg(relationship::DOUBLE) AS mean_relationship
FROM ingest_effort GROUP BY yyyymm
