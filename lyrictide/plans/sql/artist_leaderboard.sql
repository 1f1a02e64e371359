-- uses: recommend_tracks
WITH indexed AS (
    SELECT artist, count(DISTINCT track_id) / sum(count(DISTINCT track_id)) OVER () AS share
    FROM build_index GROUP BY artist
)
SELECT theme, artist, rank() OVER (PARTITION BY theme ORDER BY count(*) DESC)::INTEGER AS rank,
    count(*) AS n_suggestions, count(DISTINCT track_id) AS n_tracks,
    count(DISTINCT batch_id) AS n_batches,
    count(*) / sum(count(*)) OVER (PARTITION BY theme) / share AS exposure
FROM recommend_tracks JOIN indexed USING (artist)
GROUP BY theme, artist, share
