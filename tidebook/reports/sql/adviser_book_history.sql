-- Each adviser's book per extract day.
WITH counted AS (
    SELECT *, if(net_wealth > 0, len([v FOR v IN [fixed_income, equities, funds, real_estate, pension] IF v > 0]),
                 0) AS products
    FROM client_snapshots
)
SELECT adviser_code, snap_date, coalesce(sum(net_wealth), 0)::DECIMAL(28, 4) AS net_wealth,
       coalesce(sum(net_flow_month), 0)::DECIMAL(28, 4) AS net_flow_month,
       coalesce(sum(revenue_month), 0)::DECIMAL(28, 4) AS revenue_month,
       count(*) FILTER (is_active) AS active_clients,
       CASE WHEN active_clients >= 10 THEN avg(products) FILTER (is_active) END AS mean_products
FROM counted GROUP BY adviser_code, snap_date
