-- Each UTC hour of the log once resent records are dropped.
WITH records AS (
    SELECT * EXCLUDE (seq), min(seq) AS first_seq, count(*) AS deliveries FROM pair_observations GROUP BY ALL
)
SELECT epoch_ms(observed_ts * 1000)::DATE AS obs_date, hour(epoch_ms(observed_ts * 1000))::INT AS obs_hour,
    count(*) AS records, sum(deliveries - 1)::BIGINT AS resends, count(DISTINCT id) AS tokens,
    min(r.first_seq) AS first_seq, max(r.first_seq) AS last_seq
FROM records r
GROUP BY 1, 2
