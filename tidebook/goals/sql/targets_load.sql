-- The trusted targets after all loads.
SELECT crm_id, indicator_code, strftime(period_start, '%Y%m')::INT AS yyyymm,
       target_value, stretch_value, minimum_value,
       coalesce((SELECT arg_min(unit_id, precedence) FROM unit_spells u
                 WHERE u.crm_id = t.crm_id AND period_start BETWEEN entered_on AND left_on), 1) AS unit_id,
       min(loaded_at) OVER revisions AS created_at,
       nullif(loaded_at, min(loaded_at) OVER revisions) AS modified_at
FROM target_sheet_load t
WHERE len(errors) = 0 AND crm_id IN (SELECT crm_id FROM people)
  AND indicator_code IN (SELECT indicator_code FROM indicator_dim_merge WHERE is_active)
WINDOW revisions AS (PARTITION BY crm_id, indicator_code, period_start)
QUALIFY row_number() OVER (revisions ORDER BY loaded_at DESC, row_id DESC) = 1
