-- Assignment rows with their errors.
WITH weighted AS (
    SELECT *, indicator_type = 'CARD' AS is_card, coalesce(if(is_card, typed_weight, 0), 0) AS weight
    FROM typed_goal_rows WHERE sheet = 'assignments'
),
checked AS (
    SELECT *, indicator_code NOT IN (SELECT indicator_code FROM indicator_dim_merge) AS is_unknown,
           sum(weight) FILTER (is_card AND valid_to IS NULL)
               OVER (PARTITION BY loaded_at, crm_id, valid_from) AS open_weight
    FROM weighted
)
SELECT row_id, loaded_at, crm_id, indicator_code, indicator_type, weight, valid_from, valid_to,
       [e FOR e IN [
           if(crm_id IS NULL OR indicator_code IS NULL OR indicator_type IS NULL, 'EMPTY_REQUIRED_FIELD', NULL),
           if(is_card AND NOT (weight > 0 AND weight <= 100), 'INVALID_CARD_WEIGHT', NULL),
           if(is_unknown AND indicator_code IS NOT NULL, 'INVALID_INDICATOR_CODE', NULL),
           if(indicator_type NOT IN ('CARD', 'GATILHO', 'KPI', 'PPI', 'METRICA'), 'INVALID_INDICATOR_TYPE', NULL),
           if(is_card AND crm_id IS NOT NULL AND valid_from IS NOT NULL AND abs(open_weight - 100) > 0.01,
              'INVALID_WEIGHT_SUM', NULL)
       ] IF e IS NOT NULL] AS errors,
       md5(concat(crm_id, '_', indicator_code, '_', valid_from)) AS row_hash
FROM checked
