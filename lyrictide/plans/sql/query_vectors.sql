-- uses: theme_term_weights
SELECT batch_id, theme, (SELECT count(*) FROM pruned_vocabulary)::INTEGER AS width,
    list(term_id ORDER BY term_id) AS term_ids, list(weight ORDER BY term_id) AS weights,
    sqrt(sum(weight * weight)) AS norm
FROM theme_term_weights JOIN pruned_vocabulary USING (term)
GROUP BY batch_id, theme
