-- Each token's stretches of observations less than a minute apart.
WITH gaps AS (
    SELECT *, observed_ts - lag(observed_ts) OVER (PARTITION BY id ORDER BY observed_ts, seq) AS gap
    FROM pair_observations
    WHERE id IS NOT NULL
)
SELECT id, min(observed_ts) AS session_start, max(observed_ts) AS session_end, count(*) AS observations,
    max(fdv) AS peak_fdv
FROM (SELECT *, count(*) FILTER (gap >= 60) OVER (PARTITION BY id ORDER BY observed_ts, seq) AS session FROM gaps)
GROUP BY id, session
