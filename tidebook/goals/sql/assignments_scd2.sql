-- The assignment history after all loads.
WITH quarters AS (
    SELECT *, make_date(year(valid_from), unnest([1, 4, 7, 10]), 1) AS first_day
    FROM assignment_sheet_load
    WHERE len(errors) = 0 AND crm_id IN (SELECT crm_id FROM people)
      AND indicator_code IN (SELECT indicator_code FROM indicator_dim_merge WHERE is_active)
),
opened AS (
    SELECT *, (first_day + INTERVAL 3 MONTH)::DATE - 1 AS final_day,
           (SELECT min(l.loaded_at) FROM assignment_sheet_load l
            WHERE l.crm_id = q.crm_id AND l.indicator_code = q.indicator_code
              AND l.loaded_at > q.loaded_at) AS closed_at
    FROM quarters q
    WHERE first_day + INTERVAL 3 MONTH > valid_from AND first_day <= coalesce(valid_to, first_day)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY crm_id, indicator_code, first_day, loaded_at)
)
SELECT crm_id, indicator_code, strftime(first_day, '%Y-Q') || quarter(first_day) AS quarter, loaded_at, weight,
       coalesce((SELECT arg_min(unit_id, precedence) FROM unit_spells u
                 WHERE u.crm_id = o.crm_id AND first_day BETWEEN entered_on AND left_on), 1) AS unit_id,
       first_day AS valid_from, coalesce(closed_at::DATE - 1, final_day) AS valid_to,
       closed_at IS NULL AS is_current
FROM opened o
