-- The stored tokens that break a retention rule.
SELECT *, ['low_cap', 'never_updated', 'illiquid', 'expired'][
    list_position([low_cap, never_updated, illiquid, expired], true)
] AS cause
FROM (
    SELECT id, address, 1741032000 - created_timestamp AS age_seconds,
        (fdv < 10000 AND age_seconds >= 3600) IS TRUE AS low_cap,
        (internal_update_timestamp IS NULL AND age_seconds >= 300) IS TRUE AS never_updated,
        (cur_liq_usd / nullif(fdv, 0) < 0.03) IS TRUE AS illiquid,
        (age_seconds >= 172800) IS TRUE AS expired
    FROM token_data
)
WHERE low_cap OR never_updated OR illiquid OR expired
