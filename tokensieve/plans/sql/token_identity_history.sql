-- Each run of observations in which a token kept its name, symbol and links.
WITH marked AS (
    SELECT *, [name, symbol, twitter, website] IS DISTINCT FROM
        lag([name, symbol, twitter, website]) OVER (PARTITION BY id ORDER BY observed_ts, seq) AS is_new
    FROM (SELECT * REPLACE (nullif(twitter, '') AS twitter, nullif(website, '') AS website) FROM pair_observations)
    WHERE id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY observed_ts, seq) AS version FROM marked
)
SELECT id, version, name, symbol, twitter, website, min(observed_ts) AS valid_from,
    lead(min(observed_ts)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS observations
FROM numbered
GROUP BY id, version, name, symbol, twitter, website
