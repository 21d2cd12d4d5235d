-- Each response once, with the reason it is unreadable, if it is.
SELECT response_id, received_ms,
    CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN json_type(try_cast(body AS JSON), '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data' END AS reason,
    body, count(*) AS deliveries
FROM feed_responses
GROUP BY response_id, received_ms, body
