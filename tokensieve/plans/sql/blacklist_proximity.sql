-- Each token's distance in ties from the nearest confirmed scam.
-- uses: token_sightings, link_ties
WITH RECURSIVE reached(id, hops, nearest_source) USING KEY (id) AS (
    SELECT DISTINCT id, 0, id
    FROM token_sightings
    WHERE token_address IN (SELECT token_address FROM blacklist WHERE status = 'confirmed')
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source)
    FROM reached JOIN link_ties USING (id)
    WHERE other NOT IN (SELECT id FROM recurring.reached)
    GROUP BY other
)
FROM reached
