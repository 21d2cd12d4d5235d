-- The records of readable responses that match the request.
-- uses: pair_feed_scan
SELECT response_id, position, received_ms, id, address, name, symbol, buys AS buys_count, sells AS sells_count,
    market_cap_usd AS market_cap, liquidity_usd AS cur_liq_usd, liquidity_pool_burn_percentage AS lp_burned_perc,
    top10_holders_supply_perc AS top_holders_perc, nullif(twitter, '') AS twitter, nullif(website, '') AS website,
    pool_creation_block_timestamp AS created_timestamp
FROM pair_feed_scan
WHERE chain_id = 1399811149 AND NOT mint_authority AND NOT freeze_authority
