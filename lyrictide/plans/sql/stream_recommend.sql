-- uses: top_words recommend_tracks
SELECT batch_id, theme, 'word' AS kind, term AS entry, rank, display AS label,
    NULL::VARCHAR AS artist, weight AS score
FROM top_words
UNION ALL
SELECT batch_id, theme, 'track', track_id, rank, title, artist, score FROM recommend_tracks
