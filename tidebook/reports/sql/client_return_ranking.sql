-- Clients ranked by monthly return.
WITH latest AS (
    SELECT client_id, ret_year * 100 + ret_month AS yyyymm, return_pct
    FROM monthly_returns WHERE return_pct IS NOT NULL AND ret_month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY client_id, ret_year, ret_month
                               ORDER BY report_date DESC, loaded_at DESC, return_pct DESC) = 1
)
SELECT *, rank() OVER (PARTITION BY yyyymm ORDER BY return_pct DESC) AS place,
       count(*) OVER (PARTITION BY yyyymm) AS participants
FROM latest
