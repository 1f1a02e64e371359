-- uses: recommend_tracks
SELECT batch_id, theme, track_id,
    row_number() OVER (
        PARTITION BY batch_id, theme, track_id ORDER BY round(contribution, 9) DESC, term
    )::INTEGER AS position,
    term, display, contribution, contribution / score AS share
FROM recommend_tracks JOIN theme_contributions USING (batch_id, theme, track_id)
WHERE contribution > 0
QUALIFY position <= 3
