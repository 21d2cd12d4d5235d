-- The ways in which each stored token disagrees with itself or the other tables.
-- uses: snapshot_stats
WITH tokens AS (
    SELECT id, priority_level, snapshot_count, id IN (SELECT id FROM shortlist) AS listed,
        (weighted_avg_composite_score IS NOT NULL)::INT + (cumulative_composite_growth IS NOT NULL)::INT AS scores
    FROM token_data JOIN snapshot_stats USING (id)
)
SELECT id, finding, priority_level, snapshot_count
FROM tokens, LATERAL (VALUES
    ('bad_priority', (priority_level IN (0, 0.5, 1, 2, 3, 4, 5)) IS NOT TRUE),
    ('promoted_not_listed', priority_level = 5 AND NOT listed),
    ('listed_not_promoted', listed AND priority_level IS DISTINCT FROM 5),
    ('half_scored', scores = 1),
    ('ranked_unscored', priority_level > 0 AND scores < 2),
    ('score_missing', scores = 0 AND snapshot_count >= 10),
    ('no_history', snapshot_count = 0)
) checks(finding, holds)
WHERE holds
