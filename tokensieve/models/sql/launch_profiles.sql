-- Each pool's first complete holder report, which the clusters are made from.
SELECT address, report_id, top10_holders_supply_perc, insider_wallets_supply_perc, dev_holding_supply_perc,
    sniper_wallets_count
FROM holder_reports
WHERE COLUMNS(* EXCLUDE (holders)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address ORDER BY reported_ts, report_id) = 1
