-- uses: track_pairs pruned_vocabulary
WITH uses AS (SELECT * FROM track_pairs WHERE NOT is_excluded)
SELECT source_term_id, term,
    CASE
        WHEN term IN (SELECT term FROM stop_stems) THEN 'stop_word'
        WHEN NOT regexp_full_match(term, '[a-zA-Z''\-\s\v]*') THEN 'not_plain_letters'
        ELSE 'no_display_word'
    END AS pruned_as,
    count(tf) AS n_tracks,
    coalesce(sum(tf), 0)::BIGINT AS occurrences,
    coalesce(sum(tf) / (SELECT sum(tf) FROM uses), 0) AS share
FROM (FROM header_terms ANTI JOIN pruned_vocabulary USING (source_term_id))
LEFT JOIN uses USING (source_term_id)
GROUP BY source_term_id, term
