-- The first five space-separated pieces of each stored name.
SELECT id, position::INT AS position, lower(word) AS word
FROM token_data, unnest(string_split(name, ' ')[:5]) WITH ORDINALITY AS pieces(word, position)
