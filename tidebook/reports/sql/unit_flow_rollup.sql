-- Adviser net flow credited to the adviser's unit and all units above it.
WITH RECURSIVE reached(own_id, unit_id, parent_id) AS (
    SELECT unit_id, unit_id, parent_id FROM org_units
    UNION
    SELECT own_id, u.unit_id, u.parent_id FROM reached r JOIN org_units u ON u.unit_id = r.parent_id
),
placed AS (
    SELECT as_of, net_flow,
           (SELECT arg_min(unit_id, precedence) FROM unit_spells u
            WHERE u.crm_id = f.crm_id AND as_of BETWEEN entered_on AND left_on) AS own_id
    FROM net_flow_by_adviser f
)
SELECT unit_id, as_of, count(*) AS advisers, sum(if(own_id = unit_id, net_flow, 0))::DECIMAL(28, 2) AS own_net_flow,
       sum(net_flow)::DECIMAL(28, 2) AS net_flow, sum(net_flow)::DOUBLE / count(*) AS mean_per_adviser
FROM placed JOIN reached USING (own_id) GROUP BY unit_id, as_of
