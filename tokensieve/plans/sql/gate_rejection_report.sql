-- Rejections per hour and reason.
-- uses: admission_gate
WITH judged AS (
    SELECT g.id, reasons, floor(observed_ts / 3600)::BIGINT * 3600 AS hour_start,
        count(*) OVER (PARTITION BY hour_start) AS hour_total
    FROM admission_gate g JOIN pair_observations USING (seq)
)
SELECT hour_start, reason, count(*) AS rejected, count(DISTINCT id) AS tokens,
    count(*) FILTER (reason = reasons) AS only_reason, count(*) / hour_total AS hour_share
FROM judged, unnest(string_split(reasons, ',')) r(reason)
WHERE reason <> ''
GROUP BY hour_start, hour_total, reason
