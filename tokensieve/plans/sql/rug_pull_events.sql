-- Each token's first observation with under a tenth of the last hour's peak liquidity.
SELECT *
FROM (
    SELECT id, seq, observed_ts, address, token_address, cur_liq_usd,
        max(cur_liq_usd) OVER (
            PARTITION BY id ORDER BY observed_ts RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING
        ) AS peak_liq_usd
    FROM pair_observations
    WHERE id IS NOT NULL AND cur_liq_usd >= 0
)
WHERE 10 * cur_liq_usd < peak_liq_usd
QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_ts, seq) = 1
