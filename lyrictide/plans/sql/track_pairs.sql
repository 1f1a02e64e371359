-- uses: latest_tracks
SELECT track_id, is_excluded, unnest(indices) AS source_term_id, unnest(counts) AS tf
FROM latest_tracks
