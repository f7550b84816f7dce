-- Profiles by status on every day, and by company segment on the latest.
WITH labelled AS (
    SELECT 'status' AS dimension, status AS raw_label, * FROM client_profile_history
    UNION ALL
    SELECT 'company_segment', company_segment, * FROM client_profile_history
    WHERE company_segment IS NOT NULL AND snap_date = (SELECT max(snap_date) FROM client_profile_history)
)
SELECT dimension, snap_date, lower(trim(raw_label, ' ')) AS label, count(*) AS clients,
       coalesce(sum(net_wealth), 0)::DECIMAL(28, 4) AS net_wealth, 100 * avg(sow_fraction) AS mean_sow_pct
FROM labelled GROUP BY ALL
