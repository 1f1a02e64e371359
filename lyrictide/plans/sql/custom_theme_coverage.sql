-- uses: custom_theme_matches
SELECT theme_word, n_listeners, count(seq) AS n_messages, count(DISTINCT batch_id) AS n_batches,
    max(batch_id) AS last_batch_id
FROM (SELECT theme_word, count(*) AS n_listeners FROM listeners WHERE theme_word <> '' GROUP BY ALL)
LEFT JOIN custom_theme_matches USING (theme_word)
GROUP BY ALL
