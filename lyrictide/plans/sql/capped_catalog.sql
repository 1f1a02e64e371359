-- uses: build_index
SELECT track_id, artist, title, count(*)::INTEGER AS n_terms, max(norm) AS norm
FROM build_index
GROUP BY ALL
ORDER BY track_id
LIMIT 237642
