-- Dated unit memberships. Of those that hold on a day, the lowest precedence counts.
SELECT m.crm_id, unit_id, unit_name, m.entered_on, coalesce(m.left_on, DATE '9999-12-31') AS left_on,
       row_number() OVER (PARTITION BY m.crm_id ORDER BY m.entered_on DESC, unit_id) AS precedence
FROM (SELECT unit_id, unit_name, unnest(members) AS m FROM org_units)
WHERE m.entered_on IS NOT NULL
