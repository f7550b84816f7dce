-- The staff list.
SELECT crm_id, person_name, adviser_level, ended_on IS NULL AS is_active,
       (2025 - year(started_on))::INT AS tenure_years,
       (SELECT arg_min(unit_id, precedence) FROM unit_spells u
        WHERE u.crm_id = p.crm_id AND left_on = DATE '9999-12-31') AS unit_id,
       coalesce((SELECT list(u.unit_id ORDER BY entered_on, u.unit_id) FROM unit_spells u
                 WHERE u.crm_id = p.crm_id), []) AS unit_history,
       EXISTS (SELECT 1 FROM client_snapshots s WHERE s.adviser_code = p.adviser_code) AS has_clients
FROM people p
