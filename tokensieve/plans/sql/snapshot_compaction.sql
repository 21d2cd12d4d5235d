-- Each token's history summed up by hour.
-- uses: snapshot_steps
SELECT token_id, hour_start, count(*) AS snapshots, max(created_timestamp) AS latest_timestamp,
    sum(hour_weight) AS weight_sum, sum(composite_score * hour_weight) AS weighted_score_sum,
    first(composite_score ORDER BY position) AS first_score, last(composite_score ORDER BY position) AS last_score,
    coalesce(sum(step_perc), 0) AS growth
FROM (
    SELECT *, floor(created_timestamp / 3600)::BIGINT * 3600 AS hour_start,
        exp((created_timestamp - hour_start - 3600) / 36000) AS hour_weight
    FROM snapshot_steps
)
GROUP BY token_id, hour_start
