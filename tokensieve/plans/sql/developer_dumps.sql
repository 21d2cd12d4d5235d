-- The reports in which a developer above the limit sold half or more, with the prices around them.
WITH changes AS (
    SELECT report_id, address, reported_ts, lag(dev_holding_supply_perc) OVER pool AS dev_before,
        dev_holding_supply_perc AS dev_after, lag(reported_ts) OVER pool AS earlier_ts
    FROM (SELECT DISTINCT * FROM holder_reports)
    WHERE address IS NOT NULL AND dev_holding_supply_perc BETWEEN 0 AND 100
    WINDOW pool AS (PARTITION BY address ORDER BY reported_ts, report_id)
)
SELECT report_id, c.address, reported_ts, dev_before, dev_after,
    last(price_usd ORDER BY observed_ts, seq) FILTER (observed_ts <= earlier_ts) AS price_before,
    first(price_usd ORDER BY observed_ts, seq) FILTER (observed_ts >= reported_ts) AS price_after
FROM changes c LEFT JOIN pair_observations o ON o.address = c.address AND price_usd > 0
WHERE dev_before > 3.75 AND dev_after <= dev_before / 2
GROUP BY report_id, c.address, reported_ts, dev_before, dev_after
