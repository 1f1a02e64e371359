-- uses: recommend_tracks
WITH starts AS (
    SELECT *, if(
        lag(batch_id) OVER (PARTITION BY theme, track_id ORDER BY batch_id) = batch_id - 1,
        NULL, batch_id
    ) AS opens
    FROM recommend_tracks
)
SELECT theme, track_id, first_batch_id, max(batch_id) AS last_batch_id, count(*) AS n_batches,
    min(rank) AS best_rank, avg(score) AS mean_score
FROM (
    SELECT *, max(opens) OVER (PARTITION BY theme, track_id ORDER BY batch_id) AS first_batch_id
    FROM starts
)
GROUP BY ALL
