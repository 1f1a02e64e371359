-- uses: recommend_tracks
SELECT batch_id, theme, previous_batch_id, len(tracks) AS n_tracks,
    len(tracks) - len(list_intersect(tracks, earlier)) AS n_entered,
    len(earlier) - len(list_intersect(tracks, earlier)) AS n_left
FROM (
    SELECT *, lag(batch_id) OVER by_time AS previous_batch_id,
        coalesce(lag(tracks) OVER by_time, []) AS earlier
    FROM (SELECT batch_id, theme, list(track_id) AS tracks FROM recommend_tracks GROUP BY ALL)
    WINDOW by_time AS (PARTITION BY theme ORDER BY batch_id)
)
