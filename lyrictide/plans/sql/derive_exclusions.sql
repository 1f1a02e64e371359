-- uses: track_pairs pruned_vocabulary track_metadata
SELECT * FROM (
    SELECT track_id,
        track_id NOT IN (
            SELECT track_id FROM track_pairs JOIN pruned_vocabulary USING (source_term_id)
        ) AS no_lyrics,
        track_id NOT IN (SELECT track_id FROM track_metadata) AS no_metadata
    FROM latest_tracks
)
WHERE no_lyrics OR no_metadata
