-- The lite records in the shortlist's columns.
-- uses: pair_normalize
SELECT NULL::BIGINT AS arrival_id, NULL::INT AS position, * FROM shortlist WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (received_ms) RENAME (market_cap AS fdv),
    1 AS price_usd, 1 AS init_liq_usd, 1 AS init_liq_quote, 1 AS init_liq_token, 1 AS cur_liq_quote,
    0 AS vip_priority_level
FROM pair_normalize
