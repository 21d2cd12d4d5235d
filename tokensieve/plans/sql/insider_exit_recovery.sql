-- The pools whose insiders left, and how they stood then and in the end.
WITH shares AS (
    SELECT address, reported_ts, report_id, insider_wallets_supply_perc AS share,
        max(insider_wallets_supply_perc) OVER (PARTITION BY address ORDER BY reported_ts, report_id) AS peak
    FROM holder_reports
    WHERE address IS NOT NULL AND insider_wallets_supply_perc BETWEEN 0 AND 100
), exits AS (
    SELECT address, reported_ts AS exit_ts, peak AS peak_insider_perc
    FROM shares
    WHERE share <= 1 AND peak >= 10
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY reported_ts, report_id) = 1
)
SELECT e.*, last(fdv ORDER BY observed_ts, seq) FILTER (observed_ts <= exit_ts) AS fdv_at_exit,
    last(fdv ORDER BY observed_ts, seq) FILTER (observed_ts > exit_ts) AS final_fdv,
    last((fdv >= 10000 AND cur_liq_usd / fdv >= 0.03) IS TRUE ORDER BY observed_ts, seq)
        FILTER (observed_ts > exit_ts) AS survived
FROM exits e LEFT JOIN pair_observations o ON o.address = e.address AND fdv > 0
GROUP BY e.address, exit_ts, peak_insider_perc
