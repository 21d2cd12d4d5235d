-- The records that the payloads hold when the stream ends.
-- uses: batch_dedup_first
SELECT batch_start, arrival_id, position, id, name, buys_count, market_cap, twitter FROM batch_dedup_first
