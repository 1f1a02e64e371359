-- uses: theme_term_weights
SELECT batch_id, theme, term,
    rank() OVER (PARTITION BY batch_id, theme ORDER BY tf DESC)::INTEGER AS rank, display, weight
FROM theme_term_weights JOIN pruned_vocabulary USING (term)
QUALIFY rank <= 10
