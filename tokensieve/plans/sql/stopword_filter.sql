-- The name pieces that can trend.
-- uses: name_words, stop_words
SELECT * FROM name_words ANTI JOIN stop_words USING (word) WHERE strlen(word) >= 3
