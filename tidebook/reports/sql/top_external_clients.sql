-- The hundred largest external portfolios, each with the adviser named on most of its value.
WITH held AS (SELECT * FROM latest_positions WHERE custody = 'external' AND client_id IS NOT NULL),
main_advisers AS (
    SELECT client_id, adviser_code FROM held WHERE adviser_code IS NOT NULL GROUP BY client_id, adviser_code
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY coalesce(sum(net_value), 0) DESC, adviser_code) = 1
)
SELECT client_id, a.adviser_code, coalesce(sum(net_value), 0)::DECIMAL(28, 4) AS net_value,
       count(DISTINCT institution) AS institutions, count(DISTINCT product) AS products
FROM held LEFT JOIN main_advisers a USING (client_id)
GROUP BY ALL ORDER BY 3 DESC, client_id LIMIT 100
