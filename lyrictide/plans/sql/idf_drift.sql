-- uses: build_index catalog_idf
SELECT track_id, max(norm) AS old_norm, sqrt(sum(renewed * renewed)) AS new_norm,
    sum(weight * renewed) / old_norm / nullif(new_norm, 0) AS similarity
FROM (
    SELECT track_id, norm, weight,
        (0.4 + 0.6 * (tf / max(tf) OVER (PARTITION BY track_id))) * idf AS renewed
    FROM build_index JOIN catalog_counts USING (track_id, term_id) JOIN catalog_idf USING (term_id)
)
GROUP BY track_id
