-- The tokens that the crash model rates, with what it learns to predict.
SELECT id, max(observed_ts) FILTER (number = 10) AS cutoff_ts, bool_or(illiquid) AS crashed,
    cutoff_ts >= 1741042800 AS held_out
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY observed_ts, seq) AS number,
        (cur_liq_usd / nullif(fdv, 0) < 0.03) IS TRUE AS illiquid
    FROM pair_observations
    WHERE id IS NOT NULL
)
GROUP BY id
HAVING count(*) > 10 AND NOT bool_or(illiquid AND number <= 10)
