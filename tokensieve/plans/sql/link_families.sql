-- The connected sets of tied tokens.
-- uses: recycled_links, link_ties
WITH RECURSIVE reachable AS (
    FROM link_ties
    UNION
    SELECT r.id, t.other FROM reachable r JOIN link_ties t ON t.id = r.other
), members AS (
    SELECT id, min(other) AS family_id, count(*) AS family_size FROM reachable GROUP BY id
)
SELECT members.*, shared_links
FROM members JOIN (
    SELECT family_id, count(DISTINCT (kind, link)) AS shared_links
    FROM members JOIN recycled_links USING (id)
    GROUP BY family_id
) USING (family_id)
