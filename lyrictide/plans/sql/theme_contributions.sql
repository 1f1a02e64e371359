-- uses: theme_term_weights build_index
SELECT batch_id, theme, track_id, term, display, unit * weight / norm AS contribution
FROM (
    SELECT batch_id, theme, term,
        weight / sqrt(sum(weight * weight) OVER (PARTITION BY batch_id, theme)) AS unit
    FROM theme_term_weights
)
JOIN build_index USING (term)
