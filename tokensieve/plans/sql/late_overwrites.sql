-- The admitted observations that are older than one that arrived before them.
-- uses: admitted_observations
SELECT seq, id, observed_ts,
    max(observed_ts) OVER (PARTITION BY id ORDER BY seq) - observed_ts AS seconds_behind,
    seq = max(seq) OVER (PARTITION BY id) AS is_final
FROM admitted_observations
QUALIFY seconds_behind > 0
