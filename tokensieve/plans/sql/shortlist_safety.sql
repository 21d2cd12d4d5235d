-- The scam checks that each shortlisted token fails.
-- uses: listed_mints, rug_pull_events, developer_dumps, bundler_signals
-- uses: token_sightings, golden_silver_lists
WITH branded AS (
    SELECT *, regexp_extract_all(lower(name), '[^ ]+') AS name_words,
        regexp_extract_all(lower(symbol), '[^ ]+') AS symbol_words
    FROM (FROM token_data UNION ALL BY NAME FROM shortlist ANTI JOIN token_data USING (id))
), copycats AS (
    SELECT id FROM branded
    WHERE len(name_words) > 0 AND len(symbol_words) > 0
    WINDOW brand AS (PARTITION BY name_words, symbol_words ORDER BY created_timestamp NULLS LAST, id)
    QUALIFY id <> first(id) OVER brand AND (token_address = first(token_address) OVER brand) IS NOT TRUE
), spellings AS (
    SELECT id, min(created_timestamp) FILTER (created_timestamp > 0) OVER (PARTITION BY id) AS launch,
        unnest(['twitter', 'website', 'img_url']) AS kind, unnest([twitter, website, img_url]) AS spelling
    FROM (FROM token_sightings UNION ALL BY NAME FROM shortlist)
), imitators AS (
    SELECT id, rtrim(regexp_replace(lower(trim(spelling, ' ')), '^(https?://)?(www\.)?', ''), '/') AS link
    FROM spellings
    WHERE link <> ''
    QUALIFY id <> first(id) OVER (PARTITION BY kind, link ORDER BY launch NULLS LAST, id)
)
SELECT *, warnings = '' AS whitelisted
FROM (
    SELECT id, s.name, vip_priority_level, concat_ws(',',
        CASE WHEN token_address IN (SELECT token_address FROM listed_mints) THEN 'blacklisted' END,
        CASE WHEN id IN (SELECT id FROM rug_pull_events) THEN 'rug_pull' END,
        CASE WHEN s.address IN (SELECT address FROM developer_dumps) THEN 'developer_dump' END,
        CASE WHEN id IN (SELECT id FROM bundler_signals WHERE bundled) THEN 'bundled' END,
        CASE WHEN id IN (SELECT id FROM copycats) THEN 'copycat' END,
        CASE WHEN id IN (SELECT id FROM imitators) THEN 'recycled_link' END,
        CASE WHEN risks = 'no_report' THEN risks WHEN risks IS NOT NULL THEN 'risky_holders' END
    ) AS warnings
    FROM shortlist s JOIN golden_silver_lists ON token_id = id
)
