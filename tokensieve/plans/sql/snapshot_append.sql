-- The stored snapshots and one new one per admitted observation.
-- uses: admitted_observations
SELECT *, NULL::BIGINT AS seq FROM score_snapshots
UNION ALL
SELECT (SELECT greatest(max(id), 999) FROM score_snapshots) + row_number() OVER (ORDER BY seq),
    id, liquidity_growth, volume_to_fdv_ratio, buy_sell_ratio, fdv_growth, price_momentum, composite_score,
    observed_ts, seq
FROM admitted_observations
