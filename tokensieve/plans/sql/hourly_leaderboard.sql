-- Each hour's ten best tokens by mean score.
-- uses: admitted_observations
WITH competitors AS (
    SELECT floor(observed_ts / 3600)::BIGINT * 3600 AS hour_start, id, count(*) AS observations,
        avg(composite_score) AS mean_score
    FROM admitted_observations
    GROUP BY 1, 2
    HAVING count(*) >= 10
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY hour_start ORDER BY round(mean_score, 9) DESC, observations DESC, id) AS place
    FROM competitors
)
SELECT r.hour_start, r.place, r.id, r.observations, r.mean_score, b.place AS previous_place
FROM ranked r LEFT JOIN ranked b ON b.id = r.id AND b.hour_start = r.hour_start - 3600
WHERE r.place <= 10
