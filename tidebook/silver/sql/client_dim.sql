-- One row per client seen in a snapshot.
WITH latest AS (
    SELECT * FROM daily_snapshots QUALIFY snap_date = max(snap_date) OVER (PARTITION BY client_id)
),
contacts AS (SELECT *, regexp_replace(tax_id, '[./-]', '', 'g') AS bare FROM current_register)
SELECT client_id, coalesce(client_name, client_id::VARCHAR) AS client_name, phone, email,
       CASE WHEN length(bare) = 11 THEN bare END AS cpf,
       CASE WHEN length(bare) = 14 THEN bare END AS cnpj,
       CASE length(bare) WHEN 11 THEN 'PF' WHEN 14 THEN 'PJ' ELSE 'Não definido' END AS client_type,
       birth_date, upper(sex) AS sex, profession, signup_date
FROM latest LEFT JOIN contacts USING (client_id)
