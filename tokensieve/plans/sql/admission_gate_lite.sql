-- Every lite record with the safety rules that reject it.
-- uses: pair_normalize
SELECT arrival_id, position, id, reasons = '' AS admitted, reasons
FROM (
    SELECT *, concat_ws(',', if(id IS NULL, 'no_id', NULL), if(lp_burned_perc < 97, 'low_burn', NULL)) AS reasons
    FROM pair_normalize
)
