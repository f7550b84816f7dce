-- Every transfer line, typed.
SELECT under['Código do Cliente'].id AS client_id,
       nullif(regexp_replace(under['Código Assessor Origem'].code, '[\W_]', '', 'g'), '') AS origin_code,
       nullif(regexp_replace(under['Código Assessor Destino'].code, '[\W_]', '', 'g'), '') AS adviser_code,
       under['Data Solicitação'].day AS requested_on, under['Data Transferência'].day AS move_date,
       under['Status'].txt AS status, loaded_at
FROM parsed_lines WHERE feed = 'transferencia_clientes'
