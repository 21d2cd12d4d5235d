-- Every observation with the safety rules that reject it.
SELECT seq, id, reasons = '' AS admitted, reasons
FROM (
    SELECT seq, id, concat_ws(',',
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN init_liq_usd + init_liq_quote + init_liq_token + init_liq_timestamp IS NULL THEN 'incomplete' END,
        CASE WHEN ignored THEN 'ignored' END,
        CASE WHEN mint_authority THEN 'mint_authority' END,
        CASE WHEN freeze_authority THEN 'freeze_authority' END,
        CASE WHEN lp_burned_perc < 97 THEN 'low_burn' END,
        CASE WHEN dex_i <> 6 AND token_address ILIKE '%pump' THEN 'foreign_pump' END,
        CASE WHEN dex_i = 6 AND init_liq_quote < 60 THEN 'thin_launch' END
    ) AS reasons
    FROM pair_observations
)
