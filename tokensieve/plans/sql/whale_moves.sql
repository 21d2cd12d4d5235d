-- The reports in which the top holders' share moved by five points or more.
SELECT report_id, address, reported_ts, if(share_after > share_before, 'buy', 'sell') AS direction,
    share_before, share_after, seconds_between, holders_change
FROM (
    SELECT *, lag(top10_holders_supply_perc) OVER pool AS share_before, top10_holders_supply_perc AS share_after,
        reported_ts - lag(reported_ts) OVER pool AS seconds_between,
        holders::BIGINT - lag(holders) OVER pool AS holders_change
    FROM (SELECT DISTINCT * FROM holder_reports)
    WHERE address IS NOT NULL AND top10_holders_supply_perc BETWEEN 0 AND 100
    WINDOW pool AS (PARTITION BY address ORDER BY reported_ts, report_id)
)
WHERE abs(round(share_after - share_before, 6)) >= 5
