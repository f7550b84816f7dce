-- Clients and wealth per month and band.
SELECT yyyymm,
       list_position(['Sem patrimônio', '< 10K', '10K-50K', '50K-100K', '100K-500K', '500K-1M', '1M-5M', '5M-10M',
                      '> 10M'], wealth_band) AS band_no,
       wealth_band, count(*) AS clients, 100 * count(*) / sum(count(*)) OVER (PARTITION BY yyyymm) AS clients_pct,
       sum(net_wealth)::DECIMAL(28, 4) AS net_wealth, avg(net_wealth::DOUBLE) AS mean_wealth,
       avg(sow_pct::DOUBLE) AS mean_sow_pct
FROM (SELECT *, strftime(snap_date, '%Y%m')::INT AS yyyymm FROM wealth_by_client) GROUP BY yyyymm, wealth_band
