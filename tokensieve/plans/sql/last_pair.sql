-- The size and last element of each readable response.
-- uses: judged_responses, pair_feed_scan
SELECT r.response_id, r.received_ms, coalesce(position, 0) AS pair_count, id, name,
    market_cap_usd AS market_cap, pool_creation_block_timestamp AS created_timestamp
FROM judged_responses r LEFT JOIN pair_feed_scan p ON p.response_id = r.response_id
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY r.response_id ORDER BY position DESC) = 1
