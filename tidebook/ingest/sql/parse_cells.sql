-- Every distinct cell under every cleaning rule. DuckDB has no NFKD; stripping accents stands in for it.
WITH distinct_cells AS (
    SELECT cell, count(*) AS uses FROM (SELECT unnest(cells) AS cell FROM drop_files)
    WHERE cell IS NOT NULL GROUP BY cell
),
prepared AS (
    SELECT *,
           nullif(nullif(nullif(regexp_replace(cell, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), ''),
                         'nan'), 'None') AS t,
           nullif(regexp_replace(regexp_replace(
               strip_accents(regexp_replace(lower(t), '\p{Zs}', ' ', 'g')), '[^\x00-\x7F]', '', 'g'),
               '^\s+|\s+$', '', 'g'), '') AS folded,
           regexp_replace(t, 'R\$|[\s\v\x85\p{Z}.-]', '', 'g') AS bare_money,
           CASE WHEN regexp_full_match(t, '-?\d+([.,]\d+)?') THEN replace(t, ',', '.') END AS number_text,
           CASE WHEN regexp_full_match(bare_money, '\d+(,\d+)?') THEN replace(bare_money, ',', '.')
           END AS money_text
    FROM distinct_cells
)
SELECT cell, uses, t AS as_trimmed, folded AS as_text, nullif(replace(folded, 'a', ''), '') AS as_code,
       CASE WHEN regexp_full_match(t, '\d{1,18}') THEN t::BIGINT END AS as_id,
       CASE WHEN length(t) IN (10, 16, 19) AND regexp_matches(t, '^(\d\d\D\d\d\D\d{4}|\d{4}-\d\d-\d\d)')
            THEN try_strptime(t, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d-%m-%Y', '%d.%m.%Y',
                                  '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE END AS as_date,
       CASE WHEN abs(try_cast(number_text AS DECIMAL(38, 18))) <= 999999999999
            THEN number_text::DECIMAL(18, 6) END AS as_number,
       (CASE WHEN try_cast(money_text AS DECIMAL(38, 18)) <= 999999999999
             THEN money_text::DECIMAL(18, 2) * if(contains(t, '-'), -1, 1) ELSE 0 END)::DECIMAL(18, 2) AS as_money,
       coalesce(lower(t) IN ('sim', 'ativo'), false) AS as_flag
FROM prepared
