-- The ingested tokens with their priority after classification and the boost.
-- uses: ingested_tokens, tier_table, stop_words
WITH classified AS (
    SELECT t.* REPLACE (coalesce(tier, t.priority_level) AS priority_level)
    FROM ingested_tokens t LEFT JOIN tier_table ON t.priority_level <> 5
        AND weighted_avg_composite_score >= score_from AND weighted_avg_composite_score < score_to
        AND cumulative_composite_growth >= growth_from AND cumulative_composite_growth < growth_to
        AND coalesce(fdv, 0) >= cap_from AND coalesce(fdv, 0) < cap_to
), words AS (
    SELECT unnest(string_split(lower(name), ' ')[:5]) AS word FROM classified WHERE priority_level IN (1, 2)
), trending AS (
    SELECT word FROM words ANTI JOIN stop_words USING (word) WHERE strlen(word) >= 3 GROUP BY word HAVING count(*) > 1
)
SELECT c.* REPLACE (
    CASE WHEN c.priority_level IN (1, 2) AND EXISTS (FROM trending WHERE contains(lower(name), word)) THEN 0.5
        ELSE c.priority_level END AS priority_level
)
FROM classified c
