-- The whole token table after one ingest cycle.
-- uses: token_upsert, snapshot_append
WITH steps AS (
    SELECT *, lag(composite_score) OVER (PARTITION BY token_id ORDER BY created_timestamp, id) AS previous,
        exp((created_timestamp - max(created_timestamp) OVER (PARTITION BY token_id)) / 36000) AS weight
    FROM snapshot_append
), histories AS (
    SELECT token_id AS id, count(*) AS snapshots,
        count(*) >= 10 AND 1741050000 - max(created_timestamp) < 60 AS eligible,
        coalesce(sum(composite_score * weight) / sum(weight), 0.1) AS average,
        coalesce(sum((composite_score - previous) / nullif(previous, 0) * 100), 0) AS growth
    FROM steps
    GROUP BY token_id
)
SELECT t.* REPLACE (
        if(eligible, average, t.weighted_avg_composite_score) AS weighted_avg_composite_score,
        if(eligible, growth, t.cumulative_composite_growth) AS cumulative_composite_growth,
        if(eligible, 1741050000, t.internal_update_timestamp) AS internal_update_timestamp
    ),
    coalesce(snapshots, 0) AS snapshot_count,
    t.id NOT IN (SELECT id FROM token_data) AS inserted,
    eligible IS TRUE AS rescored
FROM token_upsert t LEFT JOIN histories h ON h.id = t.id
WHERE (cur_liq_usd / nullif(fdv, 0) < 0.03) IS NOT TRUE
    AND (1741050000 - created_timestamp >= CASE
        WHEN t.internal_update_timestamp IS NULL THEN 300 WHEN fdv < 10000 THEN 3600 ELSE 172800
    END) IS NOT TRUE
