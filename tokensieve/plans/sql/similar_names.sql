-- Every pair of stored names whose trigrams overlap by 0.7 or more, from all pairs that share any.
WITH names AS (
    SELECT array_to_string(regexp_extract_all(lower(name), '[^ ]+'), ' ') AS name, count(*) AS tokens
    FROM token_data
    GROUP BY 1
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (
        SELECT DISTINCT name, tokens, substr(name, start, 3) AS trigram
        FROM names, range(1, length(name) - 1) s(start)
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity,
    a.tokens AS tokens_a, b.tokens AS tokens_b
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.name < b.name
GROUP BY a.name, a.tokens, a.size, b.name, b.tokens, b.size
HAVING similarity >= 0.7
