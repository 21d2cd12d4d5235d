-- The names of the 34 pair columns, in table order.
SELECT column_name, place
FROM (SELECT to_json(o) AS fields FROM (SELECT o.* FROM (SELECT 1) LEFT JOIN pair_observations o ON false) o),
    unnest(json_keys(fields)[3:]) WITH ORDINALITY AS c(column_name, place)
