-- Every stored token with what the suspicion model learns to predict.
SELECT id,
    (token_address IN (SELECT token_address FROM blacklist WHERE status = 'confirmed')) IS TRUE AS blacklisted,
    (created_timestamp >= 1741017600) IS TRUE AS held_out
FROM token_data
