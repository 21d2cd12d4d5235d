-- The shortlist after promotion, with each token's new priority.
WITH listed AS (
    SELECT id, name, fdv, vip_priority_level, internal_update_timestamp, false AS newly_promoted FROM shortlist
    UNION ALL
    SELECT id, name, fdv, priority_level, internal_update_timestamp, true
    FROM token_data ANTI JOIN shortlist USING (id)
    WHERE priority_level IN (0.5, 1, 2)
)
SELECT listed.*, if(priority_level IN (0.5, 1, 2), 5, priority_level) AS token_priority
FROM listed LEFT JOIN token_data USING (id)
