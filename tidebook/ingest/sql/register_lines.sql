-- The accepted register lines, typed.
SELECT under['client_id'].id AS client_id, under['client_name'].trimmed AS client_name,
       under['phone'].trimmed AS phone, under['email'].txt AS email, under['tax_id'].trimmed AS tax_id,
       coalesce(under['declared_total'].money, 0) AS declared_total,
       under['suitability'].trimmed AS suitability, under['fee_based'].trimmed AS fee_based,
       under['segment'].trimmed AS segment, under['investor_type'].trimmed AS investor_type,
       under['adviser_code'].trimmed AS adviser_code, loaded_at, file_path, line_no
FROM parsed_lines WHERE feed = 'rpa_clientes' AND client_id IS NOT NULL
