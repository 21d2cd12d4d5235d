-- The words that occur more than once in tier 1 and 2 names.
-- uses: stopword_filter
SELECT word, count(*) AS frequency, count(DISTINCT id) AS tokens
FROM stopword_filter JOIN token_data USING (id)
WHERE priority_level IN (1, 2)
GROUP BY word
HAVING count(*) > 1
