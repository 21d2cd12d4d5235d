-- Each token's average and growth over its whole stored history.
-- uses: snapshot_steps
SELECT token_id, count(*) AS snapshot_count, max(created_timestamp) AS latest_timestamp,
    coalesce(sum(composite_score * weight) / sum(weight), 0.1) AS average,
    coalesce(sum(step_perc), 0) AS growth
FROM snapshot_steps
GROUP BY token_id
