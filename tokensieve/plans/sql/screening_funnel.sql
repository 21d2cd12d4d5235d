-- How many observed tokens reach each stage of one screening.
-- uses: admitted_observations, ranked_tokens
WITH progress AS (
    SELECT CASE
        WHEN o.id NOT IN (SELECT id FROM admitted_observations) THEN 1
        WHEN r.id IS NULL THEN 2
        WHEN weighted_avg_composite_score + cumulative_composite_growth IS NULL THEN 3
        WHEN (priority_level IN (0.5, 1, 2)) IS NOT TRUE THEN 4
        WHEN o.id IN (SELECT id FROM shortlist) THEN 5
        ELSE 6 END AS reached
    FROM (SELECT DISTINCT id FROM pair_observations WHERE id IS NOT NULL) o LEFT JOIN ranked_tokens r ON r.id = o.id
), stages AS (
    SELECT stage_number::INT AS stage_number, stage,
        (SELECT count(*) FROM progress WHERE reached >= stage_number) AS tokens
    FROM unnest(['observed', 'admitted', 'retained', 'scored', 'qualified', 'promoted'])
        WITH ORDINALITY AS s(stage, stage_number)
)
SELECT *, tokens / nullif(lag(tokens) OVER (ORDER BY stage_number), 0) AS pass_rate FROM stages
