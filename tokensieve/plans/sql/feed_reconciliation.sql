-- How often and how early each feed saw each token.
-- uses: pair_normalize
SELECT id, CASE WHEN f.id IS NULL THEN 'lite_only' WHEN l.id IS NULL THEN 'full_only' ELSE 'both' END AS coverage,
    coalesce(l.records, 0) AS lite_records, coalesce(f.records, 0) AS full_records,
    l.seen AS lite_first_seen, f.seen AS full_first_seen, f.seen - l.seen AS lite_lead_seconds
FROM (SELECT id, count(*) AS records, floor(min(received_ms) / 1000)::BIGINT AS seen FROM pair_normalize GROUP BY id) l
FULL JOIN (SELECT id, count(*) AS records, min(observed_ts) AS seen FROM pair_observations GROUP BY id) f USING (id)
WHERE id IS NOT NULL
