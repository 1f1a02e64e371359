-- uses: answer_theme_requests
WITH shown AS (
    SELECT routed_requests.theme, batch_id, track_batch_id,
        (epoch_us(requested_at) - (track_batch_id + 1) * 240000000) / 1000000 AS age
    FROM answer_theme_requests
    JOIN routed_requests USING (request_id)
    JOIN (SELECT DISTINCT request_id, requested_at FROM theme_requests) USING (request_id)
)
SELECT theme, count(*) AS n_requests, count(*) - count(track_batch_id) AS n_without_tracks,
    count(*) FILTER (track_batch_id < batch_id) AS n_carried_over,
    avg(age) AS mean_age_seconds, max(age) AS max_age_seconds
FROM shown
GROUP BY theme
