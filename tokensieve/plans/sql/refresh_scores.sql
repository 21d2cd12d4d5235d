-- The stored tokens' scores and stamps after rescoring.
-- uses: snapshot_stats, history_scores
SELECT id, status = 'eligible' AS rescored,
    if(rescored, average, t.weighted_avg_composite_score) AS weighted_avg_composite_score,
    if(rescored, growth, t.cumulative_composite_growth) AS cumulative_composite_growth,
    if(rescored, 1741032000, t.internal_update_timestamp) AS internal_update_timestamp
FROM token_data t JOIN snapshot_stats USING (id) LEFT JOIN history_scores ON token_id = id
