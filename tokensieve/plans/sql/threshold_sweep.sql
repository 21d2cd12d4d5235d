-- What the gate admits under each pair of limits.
-- uses: admission_gate
WITH limits AS (
    FROM unnest([0, 50, 90, 97, 99, 100]) b(min_burn), unnest([0, 30, 60, 80]) q(min_quote)
), per_token AS (
    SELECT min_burn, min_quote,
        count(*) FILTER (
            list_has_all(['', 'low_burn', 'thin_launch'], string_split(reasons, ','))
            AND (lp_burned_perc < min_burn OR dex_i = 6 AND init_liq_quote < min_quote) IS NOT TRUE
        ) AS passes,
        bool_or(cur_liq_usd / nullif(fdv, 0) < 0.03) AS went_illiquid
    FROM pair_observations o JOIN admission_gate USING (seq), limits
    GROUP BY min_burn, min_quote, o.id
)
SELECT min_burn, min_quote, coalesce(sum(passes), 0)::BIGINT AS admitted, count(*) FILTER (passes > 0) AS tokens,
    count(*) FILTER (passes >= 10) AS scorable, count(*) FILTER (passes >= 10 AND went_illiquid) AS illiquid
FROM limits LEFT JOIN per_token USING (min_burn, min_quote)
GROUP BY min_burn, min_quote
