-- Each document's counts, and whether it passes all quality rules, tried in no particular order.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS passage
    FROM texts
), twins AS (
    SELECT row_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, passage) > 1
), covered AS (
    SELECT row_id, count(DISTINCT start + shift) AS n_covered FROM twins, range(8) AS shifts(shift) GROUP BY row_id
), counts AS (
    SELECT *, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND n_symbols <= 0.02::DOUBLE * length(body)
           AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.5::DOUBLE * length(body)
           AND len(regexp_extract_all(body, '[^\p{L}\p{M}]')) <= 0.6::DOUBLE * length(body)
           AND length(array_to_string(list_distinct(lines), '')) >= 0.7::DOUBLE * length(array_to_string(lines, ''))
           AND len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) <= 0.3::DOUBLE * n_words
           AND word_chars / n_words BETWEEN 2 AND 15 AS kept
FROM counts
