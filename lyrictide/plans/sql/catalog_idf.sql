-- uses: catalog_counts
SELECT *, ln(n_tracks / nullif(df, 0)) AS idf
FROM (
    SELECT term_id, term, count(track_id) AS df,
        (SELECT count(DISTINCT track_id) FROM catalog_counts) AS n_tracks
    FROM pruned_vocabulary LEFT JOIN catalog_counts USING (term_id)
    GROUP BY term_id, term
)
