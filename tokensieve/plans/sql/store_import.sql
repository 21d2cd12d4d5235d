-- How many rows of each export are invalid, orphaned and loaded.
WITH exported(table_name, fields) AS (
    SELECT 'token_data', to_json(t) FROM token_data t
    UNION ALL SELECT 'score_snapshots', to_json(t) FROM score_snapshots t
    UNION ALL SELECT 'shortlist', to_json(t) FROM shortlist t
    UNION ALL SELECT 'blacklist', to_json(t) FROM blacklist t
    UNION ALL SELECT 'deletion_log', to_json(t) FROM deletion_log t
), checked AS (
    SELECT table_name, fields ->> 'id' AS id, fields ->> 'token_id' AS token_id,
        list_max([length(value) FOR value IN json_extract_string(fields, '$.*')]) <= 255
        AND coalesce(fields ->> 'status', 'pending') IN ('pending', 'confirmed') AS is_valid
    FROM exported
), outcomes AS (
    SELECT table_name, CASE WHEN NOT is_valid THEN 'invalid'
        WHEN token_id IS NOT NULL
            AND token_id NOT IN (SELECT id FROM checked WHERE table_name = 'token_data' AND is_valid) THEN 'orphaned'
        ELSE 'loaded' END AS outcome
    FROM checked
)
SELECT table_name, count(outcome) AS rows_read, count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'orphaned') AS orphaned, count(*) FILTER (outcome = 'loaded') AS rows_loaded
FROM unnest(['token_data', 'score_snapshots', 'shortlist', 'blacklist', 'deletion_log']) names(table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
