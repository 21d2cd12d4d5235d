-- Each shortlisted token's list and risks by its latest holder report.
-- uses: latest_reports
SELECT id AS token_id, if(risks IS NULL, 'golden', 'silver') AS list_name, risks, address, name, holders,
    top10_holders_supply_perc, insider_wallets_supply_perc, dev_holding_supply_perc, sniper_wallets_count,
    fdv AS market_cap, vip_priority_level AS priority_level, 1741050000::BIGINT AS migrated_timestamp
FROM (
    SELECT *, if(report_id IS NULL, 'no_report', nullif(concat_ws(',',
        CASE WHEN dev_holding_supply_perc > 3.75 THEN 'developer' END,
        CASE WHEN insider_wallets_supply_perc > 20 THEN 'insiders' END,
        CASE WHEN top10_holders_supply_perc > 30 THEN 'top_holders' END,
        CASE WHEN sniper_wallets_count > 10 THEN 'snipers' END
    ), '')) AS risks
    FROM shortlist LEFT JOIN latest_reports USING (address)
)
