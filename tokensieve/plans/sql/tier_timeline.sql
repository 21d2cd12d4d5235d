-- Each run of observations in which a token kept its tier.
-- uses: tiered_observations
SELECT id, arg_min(seq, number) AS first_seq, tier, lag(tier) OVER token AS previous_tier,
    min(observed_ts) AS valid_from, lead(min(observed_ts)) OVER token AS valid_to, count(*) AS observations
FROM (SELECT *, number - row_number() OVER (PARTITION BY id, tier ORDER BY number) AS run FROM tiered_observations)
GROUP BY id, tier, run
WINDOW token AS (PARTITION BY id ORDER BY min(number))
