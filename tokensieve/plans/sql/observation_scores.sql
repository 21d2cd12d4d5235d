-- Every observation's five ratios and composite score, with unknown values filled in.
-- uses: score_terms
SELECT seq, id,
    coalesce(liquidity, 0.1) AS liquidity_growth,
    coalesce(turnover, 0.1) AS volume_to_fdv_ratio,
    coalesce(pressure, 1) AS buy_sell_ratio,
    coalesce(valuation, 0.1) AS fdv_growth,
    coalesce(momentum, 0.1) AS price_momentum,
    coalesce(
        0.25 * liquidity_term + 0.25 * turnover_term + 0.15 * pressure_term
        + 0.2 * valuation_term + 0.15 * momentum_term,
        0.1
    ) AS composite_score
FROM score_terms
