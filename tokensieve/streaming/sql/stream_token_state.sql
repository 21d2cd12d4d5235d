-- The store when the stream of observations ends.
-- uses: ingest_replay
SELECT * EXCLUDE (first_seq) FROM ingest_replay
