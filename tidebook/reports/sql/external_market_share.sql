-- Each competitor's share of the external wealth.
WITH institutions AS (
    SELECT institution, count(*) AS positions, count(DISTINCT client_id) AS clients,
           count(DISTINCT adviser_code) AS advisers, coalesce(sum(net_value), 0)::DECIMAL(28, 4) AS net_value
    FROM latest_positions WHERE custody = 'external' GROUP BY institution
)
SELECT *, 100 * net_value::DOUBLE / nullif(sum(net_value) OVER (), 0)::DOUBLE AS share_pct FROM institutions
