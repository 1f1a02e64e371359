-- uses: recommend_tracks
SELECT batch_id, theme,
    row_number() OVER (PARTITION BY batch_id, theme ORDER BY rank, track_id)::INTEGER AS position,
    track_id, artist, title, score
FROM recommend_tracks
QUALIFY position <= 10
