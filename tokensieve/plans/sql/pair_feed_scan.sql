-- Every element of a readable response, typed. Casting a field's JSON text refuses quoted numbers and flags.
-- uses: judged_responses
SELECT response_id, position::INT AS position, received_ms,
    r ->> '$.id' AS id,
    try_cast(regexp_extract(r -> '$.buys', '^-?\d+(\.0+)?$') AS INT) AS buys,
    try_cast(regexp_extract(r -> '$.sells', '^-?\d+(\.0+)?$') AS INT) AS sells,
    r ->> '$.address' AS address,
    try_cast((r -> '$.marketCapUSD')::VARCHAR AS DOUBLE) AS market_cap_usd,
    r ->> '$.name' AS name,
    r ->> '$.symbol' AS symbol,
    try_cast((r -> '$.liquidityUSD')::VARCHAR AS DOUBLE) AS liquidity_usd,
    try_cast((r -> '$.liquidityPoolBurnPercentage')::VARCHAR AS DOUBLE) AS liquidity_pool_burn_percentage,
    try_cast((r -> '$.top10HoldersSupplyPerc')::VARCHAR AS DOUBLE) AS top10_holders_supply_perc,
    try_cast(regexp_extract(r -> '$.poolCreationBlockTimestamp', '^-?\d+(\.0+)?$') AS BIGINT)
        AS pool_creation_block_timestamp,
    try_cast(regexp_extract(r -> '$.chain_id', '^-?\d+(\.0+)?$') AS BIGINT) AS chain_id,
    try_cast(regexp_extract(r -> '$.mint_authority', '^(true|false)$') AS BOOLEAN) AS mint_authority,
    try_cast(regexp_extract(r -> '$.freeze_authority', '^(true|false)$') AS BOOLEAN) AS freeze_authority,
    r ->> '$.links.twitter' AS twitter,
    r ->> '$.links.website' AS website
FROM (FROM judged_responses WHERE reason IS NULL),
    unnest(json_extract(try_cast(body AS JSON), '$.data[*]')) WITH ORDINALITY AS elements(r, position)
