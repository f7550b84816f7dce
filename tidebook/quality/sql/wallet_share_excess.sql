-- Shares of wallet above 100 percent, the hundred highest marked.
SELECT client_id, snap_date, adviser_code, net_wealth, declared_total, sow_pct, external_wealth,
       row_number() OVER (ORDER BY sow_pct DESC, client_id, snap_date) <= 100 AS is_worst
FROM wealth_fact WHERE sow_pct > 100
