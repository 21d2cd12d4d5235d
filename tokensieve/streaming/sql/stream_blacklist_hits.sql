-- The observations of each blacklisted mint, counted.
-- uses: admission_gate, listed_mints
SELECT token_address, status, count(*) AS hits, count(*) FILTER (admitted) AS admitted_hits,
    min(seq) AS first_seq, max(observed_ts) AS last_seen
FROM pair_observations JOIN admission_gate USING (seq) JOIN listed_mints USING (token_address)
GROUP BY token_address, status
