-- Value per custody and product.
SELECT custody, product, sub_product, count(DISTINCT client_id) AS clients, count(*) AS positions,
       coalesce(sum(net_value), 0)::DECIMAL(28, 4) AS net_value, avg(net_value::DOUBLE) AS mean_position
FROM latest_positions WHERE custody IN ('house', 'external') GROUP BY ALL
