-- The accepted return lines.
WITH typed AS (
    SELECT under['client_id'].id AS client_id, under['report_date'].day AS report_date,
           try_cast(under['ret_year'].id AS INT) AS ret_year, try_cast(under['ret_month'].id AS INT) AS ret_month,
           under['return_pct'].num::DECIMAL(18, 4) AS return_pct, loaded_at
    FROM parsed_lines WHERE feed = 'rentabilidade'
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL AND ret_year <= 9999 AND ret_month BETWEEN 1 AND 12
