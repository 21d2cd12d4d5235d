-- What every table knows of each shortlisted token.
-- uses: latest_reports, listed_mints
SELECT s.id, s.name, s.id IN (SELECT id FROM token_data) AS still_stored,
    o.observed_ts AS last_seen, o.fdv, o.cur_liq_usd, r.holders, r.dev_holding_supply_perc,
    coalesce(m.status, 'clear') AS blacklist_status, d.cause AS deletion_cause
FROM shortlist s
LEFT JOIN (
    FROM pair_observations QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_ts DESC, seq DESC) = 1
) o ON o.id = s.id
LEFT JOIN latest_reports r ON r.address = s.address
LEFT JOIN listed_mints m ON m.token_address = s.token_address
LEFT JOIN deletion_log d ON d.address = s.address
