-- The latest deletion of each pool once the purge is logged.
-- uses: purge_candidates
WITH deletions AS (
    SELECT *, false AS is_new FROM deletion_log
    UNION ALL
    SELECT address, arg_min(cause, id), 1741032000, true FROM purge_candidates WHERE address IS NOT NULL GROUP BY 1
)
SELECT address, cause, delete_timestamp,
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER (PARTITION BY address) = 2 THEN 'replaced' ELSE 'inserted'
    END AS change
FROM deletions
QUALIFY row_number() OVER (PARTITION BY address ORDER BY delete_timestamp DESC, is_new DESC) = 1
