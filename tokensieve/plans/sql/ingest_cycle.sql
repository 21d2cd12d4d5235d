-- The tokens that survive one ingest cycle.
-- uses: ingested_tokens
SELECT id, name, fdv, cur_liq_usd, weighted_avg_composite_score, cumulative_composite_growth, priority_level,
    internal_update_timestamp, snapshot_count, inserted, rescored
FROM ingested_tokens
