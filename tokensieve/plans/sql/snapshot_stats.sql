-- How much history each stored token has, and whether it can be scored.
-- uses: history_scores
SELECT id, coalesce(h.snapshot_count, 0) AS snapshot_count, latest_timestamp,
    CASE WHEN token_id IS NULL THEN 'no_history'
        WHEN h.snapshot_count < 10 THEN 'too_few'
        WHEN 1741032000 - latest_timestamp >= 60 THEN 'stale'
        ELSE 'eligible' END AS status
FROM token_data LEFT JOIN history_scores h ON token_id = id
