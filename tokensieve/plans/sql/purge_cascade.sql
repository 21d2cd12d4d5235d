-- The tokens and snapshots that the purge leaves.
-- uses: purge_candidates
SELECT 'token_data' AS table_name, id AS row_id, id AS token_id, created_timestamp
FROM token_data ANTI JOIN purge_candidates USING (id)
UNION ALL
SELECT 'score_snapshots', s.id::VARCHAR, token_id, created_timestamp
FROM score_snapshots s ANTI JOIN purge_candidates p ON p.id = s.token_id
