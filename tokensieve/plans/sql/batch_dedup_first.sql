-- Each id's first record in each five-second batch.
-- uses: pair_normalize
SELECT * EXCLUDE (received_ms), count(*) OVER (PARTITION BY batch_start, id) AS copies
FROM (SELECT floor(received_ms / 5000)::BIGINT * 5 AS batch_start, * FROM pair_normalize)
QUALIFY row_number() OVER (PARTITION BY batch_start, id ORDER BY arrival_id, position) = 1
