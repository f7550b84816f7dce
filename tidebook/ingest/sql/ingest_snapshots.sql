-- The snapshot lines whose key is new.
WITH typed AS (
    SELECT under['Cliente'].id AS client_id,
           coalesce(file_date, if(list_contains(header, 'data_ref'), under['data_ref'].day, loaded_at::DATE))
               AS snap_date,
           under['Assessor'].txt AS adviser_code, under['Profissão'].txt AS profession,
           under['Sexo'].txt AS sex, under['Segmento'].txt AS segment,
           under['Data de Cadastro'].day AS signup_date, under['Data de Nascimento'].day AS birth_date,
           coalesce(under['Status'].flag, false) AS is_active,
           under['Aplicação Financeira Declarada'].num::DECIMAL(16, 4) AS declared_wealth,
           under['Receita no Mês'].num::DECIMAL(16, 4) AS revenue_month,
           under['Captação Líquida em M'].num::DECIMAL(16, 4) AS net_flow_month,
           under['Net Em M'].num::DECIMAL(16, 4) AS net_wealth,
           under['Renda Fixa'].num::DECIMAL(16, 4) AS fixed_income,
           under['Renda Variável'].num::DECIMAL(16, 4) AS equities,
           under['Fundos'].num::DECIMAL(16, 4) AS funds,
           under['Fundos Imobiliários'].num::DECIMAL(16, 4) AS real_estate,
           under['Previdência'].num::DECIMAL(16, 4) AS pension,
           loaded_at, file_path, line_no
    FROM parsed_lines WHERE feed = 'positivador'
)
SELECT * EXCLUDE (file_path, line_no)
FROM typed ANTI JOIN client_snapshots USING (client_id, snap_date, adviser_code)
WHERE client_id IS NOT NULL AND snap_date IS NOT NULL AND adviser_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id, snap_date, adviser_code
                           ORDER BY loaded_at, file_path, line_no) = 1
