-- Nulls and blanks per hour and pair column.
-- uses: observation_values
WITH hours AS (
    SELECT floor(observed_ts / 3600)::BIGINT * 3600 AS hour_start, column_name, count(*) AS observations,
        count(*) - count(value) AS nulls,
        count(*) FILTER (if(kind = 'VARCHAR', value = '', try_cast(value AS DOUBLE) = 0)) AS blanks,
        nulls / observations AS null_share
    FROM observation_values
    GROUP BY 1, 2
)
SELECT h.*, b.null_share AS null_share_before
FROM hours h LEFT JOIN hours b ON b.column_name = h.column_name AND b.hour_start = h.hour_start - 3600
