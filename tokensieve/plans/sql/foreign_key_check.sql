-- The snapshots of tokens that are not stored, per token.
SELECT token_id, count(*) AS orphans, min(id) AS first_snapshot_id, max(created_timestamp) AS latest_timestamp
FROM score_snapshots
WHERE token_id IS NOT NULL AND token_id NOT IN (SELECT id FROM token_data)
GROUP BY token_id
