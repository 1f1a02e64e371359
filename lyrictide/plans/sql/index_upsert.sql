-- uses: track_vectors
WITH sound AS (
    SELECT fields[1] AS track_id, line_no, file_no, indices
    FROM track_lines JOIN catalog_lines USING (line_no)
    WHERE reason IS NULL
), weighty AS (
    SELECT row_number() OVER (ORDER BY line_no) - 1 AS term_id
    FROM idf_lines
    QUALIFY try_cast(line_text AS DOUBLE) > 0
), first_index AS (
    SELECT DISTINCT track_id, true AS was_indexed
    FROM (
        SELECT track_id, unnest(arg_max(indices, line_no)) AS source_term_id
        FROM sound WHERE file_no = 1 GROUP BY track_id
    )
    JOIN pruned_vocabulary USING (source_term_id) JOIN weighty USING (term_id)
    JOIN track_metadata USING (track_id) JOIN latest_tracks USING (track_id)
    WHERE NOT is_excluded
)
SELECT track_id,
    CASE
        WHEN was_indexed IS NULL THEN 'inserted'
        WHEN norm IS NULL THEN 'removed'
        WHEN track_id IN (SELECT track_id FROM sound WHERE file_no <> 1) THEN 'replaced'
        ELSE 'kept'
    END AS outcome,
    len(term_ids)::INTEGER AS n_terms, norm
FROM track_vectors FULL JOIN first_index USING (track_id)
