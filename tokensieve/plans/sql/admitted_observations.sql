-- The observations that pass the gate, with their metrics.
-- uses: admission_gate, observation_scores
SELECT o.*, s.* EXCLUDE (seq, id)
FROM pair_observations o JOIN observation_scores s USING (seq)
WHERE seq IN (SELECT seq FROM admission_gate WHERE admitted)
