-- The Kaplan-Meier curve of staying liquid, by age in minutes.
WITH tokens AS (
    SELECT first(created_timestamp ORDER BY observed_ts, seq) AS launch, min(observed_ts) AS first_seen,
        max(observed_ts) AS last_seen, min(observed_ts) FILTER (cur_liq_usd / nullif(fdv, 0) < 0.03) AS crashed_at
    FROM pair_observations
    WHERE id IS NOT NULL
    GROUP BY id
), lives AS (
    SELECT (first_seen - launch) // 60 AS entry_age, (coalesce(crashed_at, last_seen) - launch) // 60 AS exit_age,
        crashed_at
    FROM tokens
    WHERE launch <= first_seen
), ages AS (
    SELECT age_minutes, (SELECT count(*) FROM lives WHERE age_minutes BETWEEN entry_age AND exit_age) AS at_risk,
        crashes
    FROM (SELECT exit_age AS age_minutes, count(*) AS crashes FROM lives WHERE crashed_at IS NOT NULL GROUP BY 1)
)
SELECT *, product(1 - crashes / at_risk) OVER (ORDER BY age_minutes) AS survival FROM ages
