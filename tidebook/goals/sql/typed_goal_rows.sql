-- The rows of both goal sheets with their cells typed.
WITH parsed AS (
    SELECT *,
           [CASE WHEN abs(try_cast(n AS DECIMAL(38, 18))) <= 999999999999 THEN n::DECIMAL(18, 2) END
            FOR n IN [replace(regexp_extract(c, '^[\s\p{Z}]*(-?\d+([.,]\d+)?)[\s\p{Z}]*$', 1), ',', '.')
                      FOR c IN [weight, target_value, stretch_value, minimum_value]]] AS numbers,
           [try_cast(regexp_extract(c, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
            FOR c IN [valid_from, valid_to, period_start]] AS dates
    FROM goal_sheets
)
SELECT row_id, sheet, loaded_at, upper(nullif(trim(crm_id, ' '), '')) AS crm_id,
       replace(upper(nullif(trim(indicator_code, ' '), '')), ' ', '_') AS indicator_code,
       upper(nullif(trim(indicator_type, ' '), '')) AS indicator_type,
       numbers[1] AS typed_weight, numbers[2] AS typed_target, numbers[3] AS typed_stretch,
       numbers[4] AS typed_minimum, dates[1] AS valid_from, dates[2] AS valid_to, dates[3] AS typed_period,
       coalesce(trim(target_value, ' '), '') = '' AS target_is_blank
FROM parsed
