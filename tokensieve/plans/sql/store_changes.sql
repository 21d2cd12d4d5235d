-- The tokens that one ingest cycle inserts, changes and deletes.
-- uses: ingested_tokens, pair_columns
WITH compared AS (
    SELECT id, was.fdv AS old_fdv, now.fdv AS new_fdv, was.fields AS old_fields, now.fields AS new_fields,
        CASE WHEN was.id IS NULL THEN 'insert' WHEN now.id IS NULL THEN 'delete' ELSE 'update' END AS change
    FROM (SELECT id, fdv, to_json(t) AS fields FROM token_data t) was
    FULL JOIN (SELECT id, fdv, to_json(t) AS fields FROM ingested_tokens t) now USING (id)
)
SELECT id, change,
    CASE change WHEN 'update' THEN string_agg(column_name, ',' ORDER BY place) END AS changed_columns,
    old_fdv, new_fdv
FROM compared, pair_columns
WHERE (old_fields ->> column_name) IS DISTINCT FROM (new_fields ->> column_name)
GROUP BY id, change, old_fdv, new_fdv
