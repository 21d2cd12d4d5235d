-- How steady each token's trade size and trade count are.
SELECT id, count(*) AS observations, avg(volume / trades) AS mean_trade_size,
    stddev_pop(volume / trades) / mean_trade_size AS size_variation,
    stddev_pop(trades) / avg(trades) AS rate_variation,
    size_variation < 0.05 AND rate_variation < 0.05 AS bundled
FROM (SELECT *, buys_count::BIGINT + sells_count AS trades FROM pair_observations)
WHERE id IS NOT NULL AND volume > 0 AND trades > 0
GROUP BY id
HAVING count(*) >= 10
