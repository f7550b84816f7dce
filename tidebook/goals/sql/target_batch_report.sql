-- The quality of each target load, by target month.
SELECT loaded_at, period_start, count(*) AS row_count, count(DISTINCT crm_id) AS people,
       count(DISTINCT indicator_code) AS indicators, count(*) FILTER (target_value = 0) AS zero_targets,
       count(*) - count(stretch_value) AS missing_stretch, count(*) - count(minimum_value) AS missing_minimum,
       count(*) FILTER (list_contains(errors, 'INVALID_LOGIC')) AS invalid_logic,
       sum(target_value)::DECIMAL(28, 2) AS target_sum, avg(target_value::DOUBLE) AS target_mean
FROM target_sheet_load GROUP BY loaded_at, period_start
