-- The cleaned links that several tokens use, with each user.
-- uses: token_sightings
WITH spellings AS (
    SELECT id, min(created_timestamp) FILTER (created_timestamp > 0) OVER (PARTITION BY id) AS launch,
        unnest(['twitter', 'website', 'img_url']) AS kind, unnest([twitter, website, img_url]) AS spelling
    FROM token_sightings
), link_uses AS (
    SELECT DISTINCT id, launch, kind,
        rtrim(regexp_replace(regexp_replace(lower(trim(spelling, ' ')), '^https?://', ''), '^www\.', ''), '/') AS link
    FROM spellings
)
SELECT kind, link, id, count(*) OVER (PARTITION BY kind, link) AS tokens,
    first(id) OVER (PARTITION BY kind, link ORDER BY launch NULLS LAST, id) AS first_user
FROM link_uses
WHERE link <> ''
QUALIFY tokens > 1
