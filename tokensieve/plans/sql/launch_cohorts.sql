-- The stored tokens by launchpad and exchange, with subtotals.
SELECT coalesce(launchpad, 'all') AS origin, coalesce(exchange, 'all') AS dex, count(*) AS tokens,
    count(weighted_avg_composite_score) AS scored, count(*) FILTER (priority_level IN (0.5, 1, 2)) AS top_tier,
    count(*) FILTER (priority_level = 5) AS promoted, avg(weighted_avg_composite_score) AS mean_score,
    sum(cur_liq_usd) AS total_liquidity, median(fdv) AS median_fdv
FROM (
    SELECT *, CASE WHEN from_pump THEN 'pump' WHEN from_moonshot THEN 'moonshot' ELSE 'other' END AS launchpad,
        coalesce(dex_i::VARCHAR, 'unknown') AS exchange
    FROM token_data
)
GROUP BY CUBE (launchpad, exchange)
HAVING count(*) > 0
