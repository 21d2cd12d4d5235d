-- The token table after the lite feed has been applied.
-- uses: batch_dedup_first
WITH admitted AS (
    SELECT b.*, floor(received_ms / 1000)::BIGINT AS received,
        row_number() OVER (ORDER BY arrival_id, position) AS number
    FROM batch_dedup_first b JOIN pair_arrivals USING (arrival_id)
    WHERE id IS NOT NULL AND (lp_burned_perc < 97) IS NOT TRUE
), snapshots AS (
    SELECT token_id, composite_score, created_timestamp, false AS is_new, id AS number FROM score_snapshots
    UNION ALL
    SELECT id, 0.1, received, true, number FROM admitted
), steps AS (
    SELECT *, lag(composite_score) OVER (PARTITION BY token_id ORDER BY created_timestamp, is_new, number) AS previous,
        exp((created_timestamp - max(created_timestamp) OVER (PARTITION BY token_id)) / 36000) AS weight
    FROM snapshots
), histories AS (
    SELECT token_id AS id, count(*) AS snapshots,
        count(*) >= 10 AND 1741050000 - max(created_timestamp) < 60 AS eligible,
        coalesce(sum(composite_score * weight) / sum(weight), 0.1) AS average,
        coalesce(sum((composite_score - previous) / nullif(previous, 0) * 100), 0) AS growth
    FROM steps
    GROUP BY token_id
)
SELECT id, if(a.id IS NULL, t.name, a.name) AS name, token_address,
    if(a.id IS NULL, t.twitter, a.twitter) AS twitter, if(a.id IS NULL, t.volume, NULL) AS volume,
    if(a.id IS NULL, t.fdv, a.market_cap) AS fdv, price_usd,
    if(eligible, average, t.weighted_avg_composite_score) AS weighted_avg_composite_score,
    if(eligible, growth, t.cumulative_composite_growth) AS cumulative_composite_growth,
    if(t.id IS NULL, 0, t.priority_level) AS priority_level, internal_update_timestamp,
    coalesce(snapshots, 0) AS snapshot_count, t.id IS NULL AS inserted
FROM token_data t
FULL JOIN (FROM admitted QUALIFY number = max(number) OVER (PARTITION BY id)) a USING (id)
LEFT JOIN histories USING (id)
