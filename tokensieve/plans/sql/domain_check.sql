-- The values that break a column rule.
-- uses: observation_values
WITH cells AS (
    SELECT 'pair_observations' AS table_name, seq AS row_id, column_name, value FROM observation_values
    UNION ALL
    SELECT 'blacklist', id, unnest(['id', 'status', 'address', 'token_address']),
        unnest([id::VARCHAR, status, address, token_address])
    FROM blacklist
)
SELECT table_name, row_id, column_name, rule, length(value)::INT AS value_length
FROM cells, (VALUES ('not_null'), ('too_long'), ('not_allowed')) rules(rule)
WHERE CASE rule
    WHEN 'not_null' THEN value IS NULL AND (column_name = 'id' OR table_name = 'blacklist')
    WHEN 'too_long' THEN length(value) > 255
    ELSE column_name = 'status' AND value NOT IN ('pending', 'confirmed') END
