-- Each client's portfolio by product.
WITH products AS (
    SELECT client_id, product, count(DISTINCT asset) AS assets,
           coalesce(sum(net_value), 0)::DECIMAL(28, 4) AS net_value
    FROM latest_positions WHERE custody = 'house' AND client_id IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * net_value::DOUBLE / nullif(sum(net_value) OVER (PARTITION BY client_id), 0)::DOUBLE AS share_pct
FROM products
