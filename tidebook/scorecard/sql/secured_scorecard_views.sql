-- The access rule applied to every pair of viewer and row.
WITH RECURSIVE reached(own_id, parent_id, leader_crm_id) AS (
    SELECT unit_id, parent_id, leader_crm_id FROM org_units
    UNION
    SELECT own_id, u.parent_id, u.leader_crm_id FROM reached r JOIN org_units u ON u.unit_id = r.parent_id
),
superiors AS (
    SELECT crm_id, list(leader_crm_id) AS leaders
    FROM (SELECT crm_id, arg_min(unit_id, precedence) AS own_id FROM unit_spells WHERE left_on = DATE '9999-12-31'
          GROUP BY crm_id) JOIN reached USING (own_id)
    GROUP BY crm_id
),
viewers AS (
    SELECT crm_id AS viewer,
           'scorecard_' || unnest(['pivot', 'score', 'ranking', 'dashboard', 'timeseries']) AS view_name,
           CASE WHEN crm_id IN (SELECT leader_crm_id FROM org_units WHERE parent_id IS NULL) THEN 'executive'
                WHEN crm_id IN (SELECT leader_crm_id FROM org_units) THEN 'manager' ELSE 'adviser' END AS viewer_role
    FROM people
),
shown AS (
    SELECT 'scorecard_ranking' AS view_name, crm_id, rank_indicator FROM scorecard_ranking
    UNION ALL SELECT 'scorecard_pivot', crm_id, 0 FROM scorecard_pivot
    UNION ALL SELECT 'scorecard_score', crm_id, 0 FROM scorecard_score
    UNION ALL SELECT 'scorecard_dashboard', crm_id, 0 FROM scorecard_dashboard
    UNION ALL SELECT 'scorecard_timeseries', crm_id, 0 FROM scorecard_timeseries
),
seen AS (
    SELECT viewer, view_name, crm_id AS person, rank_indicator
    FROM viewers JOIN shown USING (view_name) LEFT JOIN superiors USING (crm_id)
    WHERE CASE viewer_role WHEN 'executive' THEN true
                           WHEN 'manager' THEN crm_id = viewer OR list_contains(leaders, viewer)
                           ELSE crm_id = viewer AND view_name IN ('scorecard_ranking', 'scorecard_dashboard') END
)
SELECT viewer AS crm_id, view_name, viewer_role, count(person) AS visible_rows,
       count(DISTINCT person) AS visible_people, coalesce(sum(rank_indicator), 0)::BIGINT AS rank_sum
FROM viewers LEFT JOIN seen USING (viewer, view_name)
GROUP BY ALL
