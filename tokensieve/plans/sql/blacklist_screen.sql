-- The stored tokens whose mint is not a confirmed scam.
SELECT id, token_address, name, priority_level,
    (SELECT count(*) FROM blacklist b WHERE b.token_address = t.token_address AND status = 'pending') AS pending_entries
FROM token_data t
WHERE NOT EXISTS (FROM blacklist b WHERE b.token_address = t.token_address AND status = 'confirmed')
