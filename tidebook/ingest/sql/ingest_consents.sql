-- Each month's consents, from the latest day that delivered the month.
SELECT try_cast(regexp_extract(translate(under['Mês'].trimmed, '-/', ''), '^\d{4}(0[1-9]|1[0-2])$') AS INT)
           AS yyyymm,
       try_strptime(regexp_extract(under['Data Permissão'].trimmed, '^\d{8}$'), '%Y%m%d')::DATE AS granted_on,
       try_cast(regexp_extract(under['Cód. Conta'].trimmed, '^\D*(\d{1,18})(\D|$)', 1) AS BIGINT) AS client_id,
       under['Tipo Pessoa'].txt AS account_type, under['Cód. Assessor'].code AS adviser_code,
       under['Status Termo'].txt AS status, coalesce(under['Instituição Bancária'].txt, '') AS institution,
       coalesce(under['SoW'].num, '0')::DECIMAL(18, 6) AS sow,
       coalesce(under['AuC'].num, '0')::DECIMAL(16, 2) AS auc,
       coalesce(under['Grupo Clientes'].txt, '') AS client_group, loaded_at
FROM parsed_lines
WHERE feed = 'oi_habilitacao' AND under['Data Permissão'].trimmed IS NOT NULL AND yyyymm IS NOT NULL
  AND client_id IS NOT NULL AND adviser_code IS NOT NULL AND account_type IS NOT NULL AND status IS NOT NULL
QUALIFY loaded_at::DATE = max(loaded_at::DATE) OVER (PARTITION BY yyyymm)
