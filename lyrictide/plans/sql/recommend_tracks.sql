-- uses: theme_scores
SELECT batch_id, theme, track_id,
    rank() OVER (PARTITION BY batch_id, theme ORDER BY round(score, 9) DESC)::INTEGER AS rank,
    artist, title, score
FROM theme_scores JOIN track_metadata USING (track_id)
WHERE score > 0
QUALIFY rank <= 10
