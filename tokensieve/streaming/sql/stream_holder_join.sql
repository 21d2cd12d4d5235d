-- Each holder report with its pool's latest observation of the minute before.
SELECT report_id, r.address, reported_ts, holders, seq, id AS token_id, fdv AS market_cap
FROM holder_reports r
LEFT JOIN pair_observations o ON o.address = r.address AND reported_ts - observed_ts BETWEEN 0 AND 59
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY observed_ts DESC, seq DESC) = 1
