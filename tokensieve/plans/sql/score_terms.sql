-- Every observation's raw ratios and the capped, unweighted term of each.
SELECT *,
    if(liquidity IS NULL, NULL, least(liquidity / 2, 1)) AS liquidity_term,
    if(turnover IS NULL, NULL, least(turnover / 0.1, 1)) AS turnover_term,
    coalesce(pressure >= 1.2 AND pressure <= 3, false)::DOUBLE AS pressure_term,
    if(valuation IS NULL, NULL, least(valuation / 10, 1)) AS valuation_term,
    if(momentum IS NULL, NULL, least(momentum, 1)) AS momentum_term
FROM (
    SELECT seq, id,
        CASE init_liq_usd WHEN 0 THEN 0 ELSE cur_liq_usd / init_liq_usd END AS liquidity,
        CASE fdv WHEN 0 THEN 0 ELSE volume / fdv END AS turnover,
        CASE sells_count WHEN 0 THEN 0 ELSE buys_count / sells_count END AS pressure,
        CASE init_liq_usd WHEN 0 THEN 0 ELSE fdv / init_liq_usd END AS valuation,
        CASE WHEN 0 IN (init_liq_usd, init_liq_token) THEN 0
            ELSE price_usd / (init_liq_usd / init_liq_token) END AS momentum
    FROM pair_observations
)
