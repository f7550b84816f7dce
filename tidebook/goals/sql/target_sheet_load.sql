-- Target rows with their errors.
WITH checked AS (
    SELECT row_id, loaded_at, crm_id, indicator_code, date_trunc('month', typed_period)::DATE AS period_start,
           last_day(typed_period) AS period_end, coalesce(typed_target, 0) AS target_value,
           nullif(typed_stretch, 0) AS stretch_value, nullif(typed_minimum, 0) AS minimum_value,
           coalesce(is_inverted, false) AS is_inverted, target_is_blank,
           count(DISTINCT month(typed_period)) OVER (PARTITION BY loaded_at, crm_id, indicator_code) AS months
    FROM typed_goal_rows LEFT JOIN indicator_dim_merge USING (indicator_code)
    WHERE sheet = 'targets'
)
SELECT * EXCLUDE (target_is_blank, months),
       [e FOR e IN [
           if(crm_id IS NULL OR indicator_code IS NULL OR period_start IS NULL OR target_is_blank,
              'EMPTY_REQUIRED_FIELD', NULL),
           if(crm_id IS NOT NULL AND indicator_code IS NOT NULL AND months < 12, 'INCOMPLETE_YEAR', NULL),
           if(stretch_value IS NOT NULL AND minimum_value IS NOT NULL
              AND if(is_inverted, stretch_value > target_value OR target_value > minimum_value,
                     minimum_value > target_value OR target_value > stretch_value), 'INVALID_LOGIC', NULL)
       ] IF e IS NOT NULL] AS errors
FROM checked
