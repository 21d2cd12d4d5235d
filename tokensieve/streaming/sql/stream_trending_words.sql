-- The words that several tokens use in each sliding hour.
-- uses: stop_words
SELECT (floor(observed_ts / 900)::BIGINT - back) * 900 AS window_start, word, count(DISTINCT id) AS tokens,
    min(observed_ts) AS first_seen
FROM (SELECT id, observed_ts, unnest(string_split(lower(name), ' ')[:5]) AS word FROM pair_observations)
ANTI JOIN stop_words USING (word), range(4) quarters(back)
WHERE id IS NOT NULL AND strlen(word) >= 3
GROUP BY 1, 2
HAVING tokens >= 2
