-- The candles when the stream ends.
-- uses: price_candles
SELECT * FROM price_candles
