-- Compounded returns over all rows, over those loaded before 2025 and over those loaded since.
WITH scoped AS (
    SELECT 'all' AS scope, * FROM monthly_returns
    UNION ALL
    SELECT CASE WHEN loaded_at < TIMESTAMP '2025-01-01' THEN 'stored' ELSE 'fresh' END, * FROM monthly_returns
),
monthly AS (
    SELECT scope, client_id, ret_year, ret_month, ret_year * 100 + ret_month AS yyyymm,
           return_pct::DOUBLE / 100 AS r_month
    FROM scoped WHERE ret_month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY scope, client_id, ret_year, ret_month
                               ORDER BY report_date DESC, loaded_at DESC, return_pct DESC) = 1
),
histories AS (
    SELECT *, list(1 + coalesce(r_month, 0)) OVER (PARTITION BY scope, client_id ORDER BY yyyymm) AS factors,
           row_number() OVER (PARTITION BY scope, client_id, ret_year ORDER BY yyyymm) AS rows_in_year
    FROM monthly
)
SELECT scope, client_id, yyyymm, r_month,
       list_product(factors[-3:]) - 1 AS r_3m,
       list_product(factors[-6:]) - 1 AS r_6m,
       list_product(factors[-12:]) - 1 AS r_12m,
       if(ret_month % 3 = 1, r_month, list_product(factors[-((ret_month - 1) % 3 + 1):]) - 1) AS r_qtd,
       if(ret_month % 6 = 1, r_month, list_product(factors[-((ret_month - 1) % 6 + 1):]) - 1) AS r_htd,
       if(ret_month = 1, r_month, list_product(factors[-rows_in_year:]) - 1) AS r_ytd
FROM histories
