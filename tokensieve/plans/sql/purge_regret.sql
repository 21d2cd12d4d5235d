-- How many deleted pools came back and recovered, per cause.
SELECT cause, count(DISTINCT d.address) AS deleted, count(DISTINCT o.address) AS returned,
    count(DISTINCT o.address) FILTER (fdv >= 20000 AND cur_liq_usd / fdv >= 0.03) AS recovered,
    recovered / deleted AS regret_share, max(fdv) AS peak_fdv
FROM deletion_log d LEFT JOIN pair_observations o ON o.address = d.address AND observed_ts > delete_timestamp
GROUP BY cause
