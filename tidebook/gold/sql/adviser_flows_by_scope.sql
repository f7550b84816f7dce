-- Adviser net flow for each scope of the movements.
WITH sums AS (
    SELECT scope, as_of, adviser_code,
           coalesce(sum(total_amount) FILTER (is_inflow), 0)::DECIMAL(28, 2) AS inflow,
           coalesce(sum(total_amount) FILTER (NOT is_inflow), 0)::DECIMAL(28, 2) AS redeemed,
           sum(total_amount)::DECIMAL(28, 2) AS net_flow,
           sum(cash_amount)::DECIMAL(28, 2) AS net_cash,
           sum(transfer_amount)::DECIMAL(28, 2) AS net_transfer,
           coalesce(avg(total_amount::DOUBLE) FILTER (is_inflow), 0) AS mean_inflow,
           coalesce(avg(total_amount::DOUBLE) FILTER (NOT is_inflow), 0) AS mean_redemption,
           count(DISTINCT client_id) FILTER (is_inflow) AS clients_in,
           count(DISTINCT client_id) FILTER (NOT is_inflow) AS clients_out,
           count(DISTINCT client_id) AS clients_any
    FROM dated_movements WHERE as_of IS NOT NULL GROUP BY ALL
)
SELECT scope, as_of, adviser_code, crm_id,
       coalesce(person_name, 'Assessor não identificado') AS adviser_name,
       CASE WHEN crm_id IS NULL THEN 'Não definido' WHEN ended_on IS NULL THEN 'Ativo' ELSE 'Inativo'
       END AS adviser_status,
       coalesce((SELECT arg_min(unit_name, precedence) FROM unit_spells u
                 WHERE u.crm_id = p.crm_id AND as_of BETWEEN entered_on AND left_on),
                'Sem estrutura') AS unit_name,
       inflow, redeemed, net_flow, net_cash, net_transfer, mean_inflow, mean_redemption,
       clients_in, clients_out, clients_in + clients_out - clients_any AS clients_both,
       clients_any - clients_out AS clients_only_in, clients_any - clients_in AS clients_only_out
FROM sums LEFT JOIN code_holders p USING (adviser_code)
