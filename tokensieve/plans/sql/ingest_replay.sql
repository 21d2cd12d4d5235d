-- The store after a purge per record: each token's writes are followed one by one, tracking where its life began.
-- uses: admitted_observations
WITH RECURSIVE clocks AS (
    SELECT seq, max(observed_ts) OVER (ORDER BY seq) AS clock,
        max(observed_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_before,
        max(observed_ts) OVER () AS final_clock
    FROM pair_observations
), writes AS MATERIALIZED (
    SELECT id, seq, name, fdv, cur_liq_usd, composite_score, clock, row_number() OVER token AS number,
        coalesce(lead(clock_before) OVER token, final_clock) - created_timestamp AS age
    FROM admitted_observations JOIN clocks USING (seq)
    WINDOW token AS (PARTITION BY id ORDER BY seq)
), lives AS (
    SELECT DISTINCT id, 0::BIGINT AS number, NULL::BIGINT AS born FROM writes
    UNION ALL
    SELECT w.id, w.number, CASE
        WHEN cur_liq_usd / nullif(fdv, 0) < 0.03 THEN NULL
        WHEN age >= CASE WHEN born IS NULL THEN 300 WHEN fdv < 10000 THEN 3600 ELSE 172800 END THEN NULL
        ELSE coalesce(born, seq) END
    FROM lives JOIN writes w ON w.id = lives.id AND w.number = lives.number + 1
), steps AS (
    SELECT *, lag(composite_score) OVER (PARTITION BY id ORDER BY seq) AS previous,
        exp((clock - max(clock) OVER (PARTITION BY id)) / 36000) AS weight
    FROM writes JOIN (SELECT id, last(born ORDER BY number) AS born FROM lives GROUP BY id) USING (id)
    WHERE seq >= born
)
SELECT id, last(name ORDER BY seq) AS name, last(fdv ORDER BY seq) AS fdv,
    min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS snapshot_count,
    CASE WHEN count(*) >= 10 THEN sum(composite_score * weight) / sum(weight) END AS weighted_avg_composite_score,
    CASE WHEN count(*) >= 10 THEN coalesce(sum((composite_score - previous) / nullif(previous, 0) * 100), 0)
    END AS cumulative_composite_growth
FROM steps
GROUP BY id
