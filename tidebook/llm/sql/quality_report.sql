-- Each document's statistics, and the lines that over five different texts of its source have.
WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[first : first + 7], ' ') FOR first IN range(1, len(words) - 6)]) AS phrase
    FROM worded
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(8) shifts(shift)
    GROUP BY doc_id
),
normalised AS (
    SELECT doc_id, source, md5(body) AS version,
           regexp_extract_all(regexp_replace(lower(unnest(lines)), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS line
    FROM worded
),
removals AS (
    SELECT doc_id, count(*) AS lost_lines, sum(len(line))::BIGINT AS lost_words
    FROM (SELECT * FROM normalised QUALIFY count(DISTINCT version) OVER (PARTITION BY source, line) > 5)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(n_words - lost_words >= 20 AND 2 * lost_words <= n_words, true) AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words
FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN removals USING (doc_id)
