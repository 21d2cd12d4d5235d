-- The score's terms and the later log return that their weights are fitted to.
-- uses: admitted_observations, score_terms
SELECT liquidity_term, turnover_term, pressure_term, valuation_term, momentum_term,
    ln(q.price_usd / a.price_usd) AS log_return
FROM admitted_observations a
JOIN score_terms USING (seq)
JOIN pair_observations q ON q.id = a.id AND q.observed_ts - a.observed_ts BETWEEN 300 AND 3600
WHERE a.price_usd > 0 AND q.price_usd > 0 AND liquidity + turnover + valuation + momentum IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY q.observed_ts, q.seq) = 1
