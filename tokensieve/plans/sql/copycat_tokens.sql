-- The stored tokens that repeat an earlier token's name and symbol.
WITH branded AS (
    SELECT *, regexp_extract_all(lower(name), '[^ ]+') AS name_words,
        regexp_extract_all(lower(symbol), '[^ ]+') AS symbol_words
    FROM token_data
)
SELECT id, name, first(id) OVER brand AS original_id,
    created_timestamp - first(created_timestamp) OVER brand AS seconds_later,
    count(*) OVER (PARTITION BY name_words, symbol_words) AS group_size
FROM branded
WHERE len(name_words) > 0 AND len(symbol_words) > 0
WINDOW brand AS (PARTITION BY name_words, symbol_words ORDER BY created_timestamp NULLS LAST, id)
QUALIFY id <> original_id AND (token_address = first(token_address) OVER brand) IS NOT TRUE
