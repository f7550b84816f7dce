-- Clients left after each filter of the return report.
WITH reported AS (SELECT client_id, yyyymm FROM returns_compounded WHERE yyyymm >= 202401),
wealthy AS (
    SELECT DISTINCT client_id FROM reported JOIN wealth_fact USING (client_id)
    WHERE strftime(snap_date, '%Y%m')::INT = yyyymm AND net_wealth >= 300000
)
SELECT 'all' AS stage, count(DISTINCT client_id) AS clients FROM reported
UNION ALL SELECT 'wealthy', count(*) FROM wealthy
UNION ALL SELECT 'personal', count(cpf) FROM wealthy JOIN client_dim USING (client_id)
