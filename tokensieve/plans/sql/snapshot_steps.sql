-- Every snapshot of a token with its place, its step from the one before, and its weight as seen from the latest.
SELECT *, row_number() OVER history AS position,
    lag(composite_score) OVER history AS previous_score,
    (composite_score - previous_score) / nullif(previous_score, 0) * 100 AS step_perc,
    exp((created_timestamp - max(created_timestamp) OVER (PARTITION BY token_id)) / 36000) AS weight
FROM score_snapshots
WHERE token_id IS NOT NULL
WINDOW history AS (PARTITION BY token_id ORDER BY created_timestamp, id)
