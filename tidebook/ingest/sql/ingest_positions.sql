-- The accepted in-house position lines.
SELECT under['Cliente'].id AS client_id, under['Data'].day AS as_of, under['Assessor'].code AS adviser_code,
       under['Produto'].txt AS product, under['Sub Produto'].txt AS sub_product, under['Ativo'].txt AS asset,
       under['Emissor'].txt AS issuer,
       nullif(regexp_replace(under['CNPJ Fundo'].trimmed, '\D', '', 'g'), '') AS fund_tax_id,
       under['Data de Vencimento'].day AS maturity_date, under['Quantidade'].num::DECIMAL(18, 4) AS quantity,
       under['NET'].num::DECIMAL(18, 4) AS net_value, loaded_at
FROM parsed_lines ANTI JOIN refused_headers USING (file_path, loaded_at)
WHERE feed = 'diversificacao' AND client_id IS NOT NULL AND as_of IS NOT NULL
