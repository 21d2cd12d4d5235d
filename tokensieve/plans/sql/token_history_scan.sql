-- The snapshots of tokens that are both shortlisted and stored, newest first.
SELECT s.id AS snapshot_id, token_id, name, priority_level, composite_score, s.created_timestamp,
    row_number() OVER (PARTITION BY token_id ORDER BY s.created_timestamp DESC, s.id DESC) AS recency
FROM score_snapshots s JOIN token_data t ON t.id = s.token_id
WHERE token_id IN (SELECT id FROM shortlist)
