-- Each shortlisted token's prices since its copy was stamped.
WITH later AS (
    SELECT id, observed_ts, seq, o.price_usd AS price,
        max(o.price_usd) OVER (PARTITION BY id ORDER BY observed_ts, seq) AS high
    FROM pair_observations o JOIN shortlist USING (id)
    WHERE o.price_usd > 0 AND (observed_ts <= internal_update_timestamp) IS NOT TRUE
)
SELECT id, vip_priority_level, count(seq) AS quotes,
    CASE WHEN price_usd > 0 THEN last(price ORDER BY observed_ts, seq) / price_usd END AS last_multiple,
    CASE WHEN price_usd > 0 THEN max(price) / price_usd END AS peak_multiple,
    max(1 - price / high) AS max_drawdown
FROM shortlist LEFT JOIN later USING (id)
GROUP BY id, vip_priority_level, price_usd
