-- The shortlist after one whole screening.
-- uses: ranked_tokens
SELECT id, name, symbol, fdv, price_usd, weighted_avg_composite_score, cumulative_composite_growth,
    vip_priority_level, false AS newly_promoted
FROM shortlist
UNION ALL
SELECT id, name, symbol, fdv, price_usd, weighted_avg_composite_score, cumulative_composite_growth,
    priority_level, true
FROM ranked_tokens ANTI JOIN shortlist USING (id)
WHERE priority_level IN (0.5, 1, 2)
