-- The fifty best prospects of each month.
SELECT strftime(snap_date, '%Y%m')::INT AS yyyymm,
       (row_number() OVER (PARTITION BY last_day(snap_date) ORDER BY potential DESC, client_id))::INT AS place,
       client_id, adviser_code, net_wealth, declared_total, sow_pct, potential
FROM wealth_by_client WHERE sow_pct < 30 AND potential > 1000000 QUALIFY place <= 50
