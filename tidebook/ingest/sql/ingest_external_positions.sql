-- Every external position line, typed.
SELECT under['Cód. Conta'].id AS client_id, loaded_at::DATE AS as_of, under['Cód. Assessor'].code AS adviser_code,
       under['Instituição Bancária'].txt AS institution, under['Produtos'].txt AS product,
       under['Sub Produtos'].txt AS sub_product, under['Ativo'].txt AS asset,
       under['Valor Bruto'].num::DECIMAL(18, 6) AS gross_value,
       under['Valor Líquido'].num::DECIMAL(18, 6) AS net_value, loaded_at
FROM parsed_lines WHERE feed = 'oi_extrato'
