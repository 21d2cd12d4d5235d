-- The blacklist with a pending entry for each rug-pulled mint that it lacked.
-- uses: rug_pull_events
WITH unlisted AS (
    FROM rug_pull_events ANTI JOIN blacklist USING (token_address)
    WHERE address IS NOT NULL AND token_address IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY token_address)
)
SELECT *, false AS added FROM blacklist
UNION ALL
SELECT (SELECT greatest(max(id), 999) FROM blacklist) + row_number() OVER (ORDER BY seq),
    'pending', address, token_address, true
FROM unlisted
