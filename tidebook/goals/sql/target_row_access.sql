-- The access rule applied to every pair of viewer and target.
WITH viewers AS (
    SELECT crm_id, EXISTS (
        SELECT 1 FROM org_units
        WHERE leader_crm_id = p.crm_id
          AND (parent_id IS NULL OR parent_id IN (SELECT unit_id FROM org_units WHERE parent_id IS NULL))
    ) AS is_manager
    FROM people p
)
SELECT v.crm_id, is_manager, count(t.crm_id) AS visible_rows, count(DISTINCT t.crm_id) AS visible_people
FROM viewers v LEFT JOIN targets_load t ON is_manager OR t.crm_id = v.crm_id
GROUP BY v.crm_id, is_manager
