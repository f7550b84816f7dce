-- Target series that lack months.
WITH series AS (
    SELECT loaded_at, crm_id, indicator_code, count(DISTINCT month(period_start))::INT AS months_found,
           list(month(period_start)) AS present
    FROM target_sheet_load WHERE crm_id IS NOT NULL AND indicator_code IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (present),
       [m::INT FOR m IN generate_series(1, 12) IF NOT list_contains(present, m)] AS missing_months
FROM series WHERE months_found < 12
