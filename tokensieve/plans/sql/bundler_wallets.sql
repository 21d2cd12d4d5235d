-- uses: valid_trades
WITH runs AS (
    SELECT list(trade_id) OVER ten AS ids, list(side) OVER ten AS sides, list(traded_ts) OVER ten AS times
    FROM valid_trades
    WINDOW ten AS (PARTITION BY address, token_amount ORDER BY traded_ts, trade_id ROWS 9 PRECEDING)
), spaced AS (
    SELECT ids, list_transform(range(1, 10), lambda i: times[i + 1] - times[i]) AS gaps
    FROM runs WHERE len(ids) = 10 AND len(list_distinct(sides)) = 2
), pools AS (
    SELECT address, sum(token_amount) AS turnover FROM valid_trades GROUP BY address
)
SELECT address, wallet,
       count(*) FILTER (side = 'buy') AS bundled_buys, count(*) FILTER (side = 'sell') AS bundled_sells,
       min(traded_ts) AS first_ts, max(traded_ts) AS last_ts,
       sum(token_amount)::DOUBLE / turnover AS turnover_share, count(*) OVER (PARTITION BY address) AS pool_wallets
FROM valid_trades JOIN pools USING (address)
WHERE trade_id IN (SELECT unnest(ids) FROM spaced WHERE list_min(gaps) > 0 AND list_max(gaps) - list_min(gaps) <= 2)
GROUP BY address, wallet, turnover
