-- The stored tokens' classes, points and priority after classification.
-- uses: tier_table
SELECT id, score_class, growth_class, cap_class, points, coalesce(tier, t.priority_level) AS priority_level,
    if(tier IS NULL, t.internal_update_timestamp, 1741032000) AS internal_update_timestamp
FROM token_data t LEFT JOIN tier_table ON t.priority_level <> 5
    AND weighted_avg_composite_score >= score_from AND weighted_avg_composite_score < score_to
    AND cumulative_composite_growth >= growth_from AND cumulative_composite_growth < growth_to
    AND coalesce(fdv, 0) >= cap_from AND coalesce(fdv, 0) < cap_to
