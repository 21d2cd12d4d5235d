-- uses: valid_trades, first_launches
WITH funded AS (
    SELECT address, funding_wallet, dev_wallet, supply,
           coalesce(funding_wallet = dev_wallet OR funding_wallet = dev_funding_wallet, false) AS dev_linked,
           list(DISTINCT wallet) AS buyers, sum(token_amount)::BIGINT AS tokens_bought
    FROM valid_trades JOIN first_launches USING (address)
    WHERE side = 'buy' AND traded_ts - launch_ts BETWEEN 0 AND 60
      AND wallet IS DISTINCT FROM dev_wallet AND funding_wallet IS NOT NULL
    GROUP BY ALL
)
SELECT address, funding_wallet, dev_wallet, dev_linked, len(buyers) AS wallets, tokens_bought,
       (SELECT coalesce(sum(token_amount), 0) FROM valid_trades AS sale
        WHERE sale.address = funded.address AND side = 'sell' AND list_contains(buyers, wallet))::BIGINT AS tokens_sold,
       CASE WHEN supply > 0 THEN 100 * tokens_bought::DOUBLE / supply END AS supply_perc,
       coalesce(supply_perc > 3.75, false) AS over_limit
FROM funded
WHERE len(buyers) >= 3
