-- The token table after each token's last admitted observation has overwritten it.
-- uses: admitted_observations
WITH writes AS (SELECT max(seq) AS seq, count(*) AS writes FROM admitted_observations GROUP BY id)
SELECT o.* EXCLUDE (seq, observed_ts), t.weighted_avg_composite_score, t.cumulative_composite_growth,
    if(t.id IS NULL, 0, t.priority_level) AS priority_level,
    CASE WHEN t.id IS NOT NULL OR writes > 1 THEN 1741050000::BIGINT END AS internal_update_timestamp
FROM pair_observations o JOIN writes USING (seq) LEFT JOIN token_data t ON t.id = o.id
UNION ALL
SELECT * FROM token_data ANTI JOIN admitted_observations USING (id)
