-- uses: build_index
SELECT track_id, (SELECT count(*) FROM pruned_vocabulary)::INTEGER AS width,
    list(term_id ORDER BY term_id) AS term_ids, list(weight ORDER BY term_id) AS weights,
    max(norm) AS norm
FROM build_index
GROUP BY track_id
