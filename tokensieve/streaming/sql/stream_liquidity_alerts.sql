-- The observations at which a shortlisted token crosses the liquidity floor.
SELECT seq, id, observed_ts, if(liquidity_ratio < 0.03, 'illiquid', 'recovered') AS alert, liquidity_ratio,
    vip_priority_level
FROM (SELECT seq, id, observed_ts, cur_liq_usd / nullif(fdv, 0) AS liquidity_ratio FROM pair_observations)
JOIN shortlist USING (id)
WHERE liquidity_ratio IS NOT NULL
QUALIFY (liquidity_ratio < 0.03) <> lag(liquidity_ratio < 0.03, 1, false) OVER (PARTITION BY id ORDER BY seq)
