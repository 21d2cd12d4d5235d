-- The lite token table when the stream of responses ends.
-- uses: new_pairs_load
SELECT id, name, market_cap, cur_liq_usd, twitter, response_id AS last_response_id,
    count(*) OVER (PARTITION BY id) AS snapshot_count
FROM (
    FROM new_pairs_load
    QUALIFY row_number() OVER (PARTITION BY floor(received_ms / 5000), id ORDER BY response_id, position) = 1
)
WHERE id IS NOT NULL AND (lp_burned_perc < 97) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, position DESC) = 1
