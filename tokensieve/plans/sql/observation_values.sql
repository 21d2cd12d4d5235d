-- One row per observation and pair column, with the value's JSON type and text.
-- uses: pair_columns
SELECT seq, observed_ts, column_name, json_type(fields, column_name) AS kind, fields ->> column_name AS value
FROM (SELECT seq, observed_ts, to_json(o) AS fields FROM pair_observations o), pair_columns
