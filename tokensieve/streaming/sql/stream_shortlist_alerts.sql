-- The first observation, in arrival order, at which each token has tier 1 or 2.
-- uses: admitted_observations, tier_table
WITH steps AS (
    SELECT *, row_number() OVER token AS observations,
        (composite_score - lag(composite_score) OVER token) / nullif(lag(composite_score) OVER token, 0) * 100 AS step,
        exp((observed_ts - first(observed_ts) OVER token) / 36000) AS weight
    FROM admitted_observations
    WINDOW token AS (PARTITION BY id ORDER BY seq)
), scored AS (
    SELECT *, sum(composite_score * weight) OVER token / sum(weight) OVER token AS average,
        coalesce(sum(step) OVER token, 0) AS growth
    FROM steps
    WINDOW token AS (PARTITION BY id ORDER BY seq)
)
SELECT id, name, seq, observed_ts, observations, tier, average AS weighted_avg_composite_score
FROM scored JOIN tier_table ON average >= score_from AND average < score_to
    AND growth >= growth_from AND growth < growth_to AND coalesce(fdv, 0) >= cap_from AND coalesce(fdv, 0) < cap_to
WHERE observations >= 10 AND tier <= 2
QUALIFY seq = min(seq) OVER (PARTITION BY id)
