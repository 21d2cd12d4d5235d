-- Each tier's prices in the hour after a token first reaches it.
-- uses: tiered_observations
WITH outcomes AS (
    SELECT tier, last(o.price_usd ORDER BY o.observed_ts, o.seq) / e.price_usd AS multiple,
        max(o.price_usd) >= 2 * e.price_usd AS has_doubled, min(o.price_usd) <= e.price_usd / 2 AS has_halved
    FROM (FROM tiered_observations QUALIFY number = min(number) OVER (PARTITION BY id, tier)) e
    LEFT JOIN pair_observations o ON o.id = e.id AND o.price_usd > 0 AND e.price_usd > 0
        AND o.observed_ts - e.observed_ts BETWEEN 1 AND 3600
    GROUP BY e.id, tier, e.price_usd
)
SELECT tier, count(*) AS entries, count(multiple) AS measured, count(*) FILTER (has_doubled) AS doubled,
    count(*) FILTER (has_halved) AS halved, avg(multiple) AS mean_multiple, median(multiple) AS median_multiple
FROM outcomes
GROUP BY tier
