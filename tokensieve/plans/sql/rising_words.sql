-- The words that more launches use than in the hour before.
-- uses: stopword_filter
WITH launches AS (
    SELECT id, floor(created_timestamp / 3600)::BIGINT * 3600 AS launch_hour,
        count(*) OVER (PARTITION BY launch_hour) AS hour_total
    FROM token_data
    WHERE created_timestamp IS NOT NULL
), counts AS (
    SELECT launch_hour, hour_total, word, count(DISTINCT id) AS tokens
    FROM launches JOIN stopword_filter USING (id)
    GROUP BY ALL
)
SELECT c.launch_hour, c.word, c.tokens, coalesce(b.tokens, 0) AS tokens_before, c.tokens / c.hour_total AS hour_share
FROM counts c LEFT JOIN counts b ON b.word = c.word AND b.launch_hour = c.launch_hour - 3600
WHERE c.tokens > coalesce(b.tokens, 1)
