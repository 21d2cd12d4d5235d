-- Five-minute candles per token.
SELECT id, floor(observed_ts / 300)::BIGINT * 300 AS bucket_start,
    first(price_usd ORDER BY observed_ts, seq) AS open_price, max(price_usd) AS high_price, min(price_usd) AS low_price,
    last(price_usd ORDER BY observed_ts, seq) AS close_price, last(volume ORDER BY observed_ts, seq) AS volume,
    count(*) AS observations
FROM pair_observations
WHERE id IS NOT NULL AND price_usd > 0
GROUP BY 1, 2
