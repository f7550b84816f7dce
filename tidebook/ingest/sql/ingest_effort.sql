-- The last effort line of each adviser and month.
SELECT under['Código AAI'].code AS adviser_code,
       try_cast(regexp_extract(under['Ano/Mês'].trimmed, '^\d{4}(0[1-9]|1[0-2])$') AS INT) AS yyyymm,
       coalesce(under['IEA final'].num, '0')::DECIMAL(18, 6) AS effort,
       coalesce(under['Esforco Prospecção'].num, '0')::DECIMAL(18, 6) AS prospecting,
       coalesce(under['Esforco Relacionamento'].num, '0')::DECIMAL(18, 6) AS relationship, loaded_at
FROM parsed_lines WHERE feed = 'iea' AND adviser_code IS NOT NULL AND yyyymm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY adviser_code, yyyymm
                           ORDER BY loaded_at DESC, file_path DESC, line_no DESC) = 1
