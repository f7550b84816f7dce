-- Landed people per indicator, and how many reached the trusted table.
WITH landed AS (
    SELECT 'assignments' AS sheet, crm_id, indicator_code FROM assignment_sheet_load
    UNION SELECT 'targets', crm_id, indicator_code FROM target_sheet_load
),
arrived AS (
    SELECT 'assignments' AS sheet, crm_id, indicator_code, true AS is_synced FROM assignments_scd2
    UNION SELECT 'targets', crm_id, indicator_code, true FROM targets_load
)
SELECT sheet, indicator_code, count(*) AS landed_people, count(is_synced) AS synced_people,
       landed_people - synced_people AS missing_people, 100 * synced_people / landed_people AS sync_pct
FROM landed LEFT JOIN arrived USING (sheet, crm_id, indicator_code)
WHERE crm_id IS NOT NULL AND indicator_code IS NOT NULL
GROUP BY sheet, indicator_code
