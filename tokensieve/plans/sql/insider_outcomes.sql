-- How pools fared, by band of their first insider share.
WITH first_reports AS (
    FROM holder_reports
    WHERE insider_wallets_supply_perc BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY reported_ts, report_id) = 1
), outcomes AS (
    SELECT least(floor(insider_wallets_supply_perc / 10) * 10, 50)::INT AS band,
        max(fdv) / first(fdv ORDER BY observed_ts, seq) AS peak, min(cur_liq_usd / fdv) AS least_cover
    FROM first_reports JOIN pair_observations USING (address)
    WHERE fdv > 0 AND observed_ts >= reported_ts
    GROUP BY address, band
)
SELECT band, count(*) AS pools, count(*) FILTER (peak >= 2) AS doubled, count(*) FILTER (least_cover < 0.03) AS crashed,
    median(peak) AS median_peak
FROM outcomes
GROUP BY band
