-- uses: decoded_records
SELECT theme_word, seq, batch_id
FROM (SELECT DISTINCT theme_word FROM listeners WHERE theme_word <> '')
JOIN decoded_records ON contains(text, theme_word)
