-- The null and repeated keys of three planned inserts.
WITH keys(target, key, is_stored) AS (
    SELECT 'token_data', id, true FROM token_data
    UNION ALL SELECT 'token_data', id, false FROM pair_observations
    UNION ALL SELECT 'shortlist', id, true FROM shortlist
    UNION ALL SELECT 'shortlist', id, false FROM token_data WHERE priority_level IN (0.5, 1, 2)
    UNION ALL SELECT 'deletion_log', address, true FROM deletion_log
    UNION ALL SELECT 'deletion_log', address, false FROM token_data
)
SELECT target, if(key IS NULL, 'null_key', 'duplicate') AS violation, coalesce(key, '') AS key_value,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows
FROM keys
GROUP BY target, key
HAVING key IS NULL OR count(*) > 1
