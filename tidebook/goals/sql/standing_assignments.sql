-- The latest-loaded assignment of each person, indicator and quarter, with the indicator's attributes.
SELECT * FROM assignments_scd2 JOIN indicator_dim_merge USING (indicator_code)
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY crm_id, indicator_code, quarter)
