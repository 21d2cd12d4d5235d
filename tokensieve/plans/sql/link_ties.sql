-- Every ordered pair of tokens that share a link, each token with itself too.
-- uses: recycled_links
SELECT DISTINCT a.id, b.id AS other FROM recycled_links a JOIN recycled_links b USING (kind, link)
