-- Each snapshot's running growth and average, the latter from all the snapshots up to it.
-- uses: snapshot_steps
SELECT s.id, s.token_id, s.position, s.previous_score, s.step_perc,
    coalesce(sum(e.step_perc), 0) AS running_growth,
    coalesce(
        sum(e.composite_score * exp((e.created_timestamp - s.created_timestamp) / 36000))
        / sum(exp((e.created_timestamp - s.created_timestamp) / 36000)),
        0.1
    ) AS running_average
FROM snapshot_steps s JOIN snapshot_steps e ON e.token_id = s.token_id AND e.position <= s.position
GROUP BY s.id, s.token_id, s.position, s.previous_score, s.step_perc
