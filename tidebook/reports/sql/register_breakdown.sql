-- Declared wealth grouped three ways.
WITH labelled(dimension, typed, declared) AS (
    SELECT 'adviser_code', adviser_code, declared_total FROM current_register WHERE declared_total > 0
    UNION ALL SELECT 'segment', segment, declared_total FROM current_register
    UNION ALL SELECT 'fee_based', fee_based, declared_total FROM current_register
)
SELECT dimension, lower(trim(coalesce(typed, ''), ' ')) AS label, count(*) AS clients,
       coalesce(sum(declared), 0)::DECIMAL(28, 2) AS declared_total, avg(declared::DOUBLE) AS mean_declared
FROM labelled GROUP BY ALL
