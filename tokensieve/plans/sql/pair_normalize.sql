-- Every arriving record, flattened to the 14 lite columns.
SELECT arrival_id, position::INT AS position, received_ms, r.id, NULL::DOUBLE AS volume,
    r.buys AS buys_count, r.sells AS sells_count, r.address, r.market_cap_usd AS market_cap, r.name, r.symbol,
    r.liquidity_usd AS cur_liq_usd, r.liquidity_pool_burn_percentage AS lp_burned_perc,
    r.top10_holders_supply_perc AS top_holders_perc,
    nullif(r.links.twitter, '') AS twitter, nullif(r.links.website, '') AS website,
    r.pool_creation_block_timestamp AS created_timestamp
FROM (SELECT *, unnest(pairs) AS r, generate_subscripts(pairs, 1) AS position FROM pair_arrivals)
WHERE r IS NOT NULL
