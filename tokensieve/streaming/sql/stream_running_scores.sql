-- Each token's scores when the stream of snapshots ends.
-- uses: history_scores
SELECT token_id, snapshot_count, latest_timestamp,
    CASE WHEN snapshot_count >= 10 THEN average END AS weighted_avg_composite_score,
    CASE WHEN snapshot_count >= 10 THEN growth END AS cumulative_composite_growth
FROM history_scores
