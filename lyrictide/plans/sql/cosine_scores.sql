-- uses: theme_scores
SELECT batch_id, theme, track_id,
    coalesce(shared_terms, 0) AS shared_terms, coalesce(score, 0) AS score
FROM (
    SELECT batch_id, theme, unnest((SELECT list(DISTINCT track_id) FROM build_index)) AS track_id
    FROM (SELECT DISTINCT batch_id, theme FROM theme_term_weights)
)
LEFT JOIN theme_scores USING (batch_id, theme, track_id)
