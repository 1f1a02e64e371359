-- uses: routed_requests top_words recommend_tracks
SELECT request_id, label, coalesce(words[:10], []) AS words, track_batch_id,
    coalesce(artists, []) AS artists, coalesce(titles, []) AS titles
FROM routed_requests AS request
LEFT JOIN (
    SELECT batch_id, theme, list(display ORDER BY rank, term) AS words FROM top_words GROUP BY ALL
) USING (batch_id, theme)
ASOF LEFT JOIN (
    SELECT batch_id AS track_batch_id, theme, list(artist ORDER BY rank, track_id) AS artists,
        list(title ORDER BY rank, track_id) AS titles
    FROM recommend_tracks GROUP BY ALL
) AS songs ON songs.theme = request.theme AND request.batch_id >= track_batch_id
