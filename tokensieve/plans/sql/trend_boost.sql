-- The stored tokens' priorities after the boost.
-- uses: trending_words
SELECT id, matched_words > 0 AS boosted, matched_words,
    if(boosted, 0.5, t.priority_level) AS priority_level,
    if(boosted, 1741032000, t.internal_update_timestamp) AS internal_update_timestamp
FROM (
    SELECT *, (
        SELECT count(*) FROM trending_words WHERE priority_level IN (1, 2) AND contains(lower(name), word)
    ) AS matched_words
    FROM token_data
) t
