-- The token table and each token's progress when the stream ends.
-- uses: admitted_observations, token_upsert
SELECT id, name, twitter, fdv, price_usd, weighted_avg_composite_score, priority_level, last_seq,
    coalesce(writes, 0) AS admitted_count
FROM token_upsert
LEFT JOIN (SELECT id, max(seq) AS last_seq, count(*) AS writes FROM admitted_observations GROUP BY id) USING (id)
