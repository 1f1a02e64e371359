-- uses: theme_scores track_subgroups
SELECT batch_id, theme, track_id, genre,
    rank() OVER (PARTITION BY batch_id, theme, genre ORDER BY round(score, 9) DESC)::INTEGER AS rank,
    score
FROM theme_scores JOIN track_subgroups USING (track_id)
WHERE score > 0
QUALIFY rank <= 10
