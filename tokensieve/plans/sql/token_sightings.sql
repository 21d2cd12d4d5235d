-- Every stored or observed row of a token.
SELECT id, token_address, created_timestamp, twitter, website, img_url
FROM (FROM token_data UNION ALL BY NAME FROM pair_observations)
WHERE id IS NOT NULL
