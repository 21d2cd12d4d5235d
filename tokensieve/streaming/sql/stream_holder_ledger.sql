-- uses: valid_trades, first_launches
WITH balances AS (
    SELECT address, wallet, launch_ts, CASE WHEN supply > 0 THEN 100 / supply END AS percent,
           wallet IS NOT DISTINCT FROM dev_wallet AS is_developer,
           greatest(sum(CASE side WHEN 'buy' THEN token_amount ELSE -token_amount END), 0) AS balance,
           bool_or(funding_wallet IN (dev_wallet, dev_funding_wallet)) AS is_insider,
           bool_or(side = 'buy' AND traded_ts - launch_ts BETWEEN 0 AND 5) AS is_sniper
    FROM valid_trades LEFT JOIN first_launches USING (address)
    GROUP BY ALL
)
SELECT address, count(*) FILTER (balance > 0)::INTEGER AS holders,
       percent * list_sum(list(balance ORDER BY balance DESC)[:10]) AS top10_holders_supply_perc,
       percent * coalesce(sum(balance) FILTER (is_insider AND NOT is_developer), 0) AS insider_wallets_supply_perc,
       percent * coalesce(sum(balance) FILTER (is_developer), 0) AS dev_holding_supply_perc,
       CASE WHEN launch_ts IS NOT NULL THEN count(*) FILTER (is_sniper AND NOT is_developer) END::INTEGER
           AS sniper_wallets_count
FROM balances
GROUP BY address, launch_ts, percent
