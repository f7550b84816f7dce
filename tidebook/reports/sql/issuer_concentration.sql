-- Exposures above a million per adviser and issuer.
SELECT adviser_code, issuer, count(DISTINCT client_id) AS clients, sum(net_value)::DECIMAL(28, 4) AS exposure
FROM latest_positions WHERE custody = 'house' AND issuer IS NOT NULL GROUP BY ALL HAVING exposure > 1000000
