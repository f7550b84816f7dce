-- Clients per extract day and share-of-wallet band.
WITH bands AS (
    SELECT snap_date, ['0%', '1-25%', '26-50%', '51-75%', '76-100%'][ceil(4 * sow_fraction)::INT + 1] AS share_band,
           count(*) AS clients
    FROM client_profile_history WHERE sow_fraction IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * clients / sum(clients) OVER (PARTITION BY snap_date) AS clients_pct FROM bands
