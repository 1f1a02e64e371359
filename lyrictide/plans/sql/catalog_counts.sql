-- uses: track_pairs pruned_vocabulary
SELECT track_id, term_id, tf
FROM track_pairs JOIN pruned_vocabulary USING (source_term_id)
WHERE NOT is_excluded
