-- uses: catalog_counts track_metadata
WITH supplied AS (
    SELECT row_number() OVER (ORDER BY line_no) - 1 AS term_id,
        try_cast(line_text AS DOUBLE) AS idf
    FROM idf_lines
), weighted AS (
    SELECT track_id, term_id,
        (0.4 + 0.6 * (tf / max(tf) OVER (PARTITION BY track_id))) * coalesce(idf, 0) AS weight
    FROM catalog_counts LEFT JOIN supplied USING (term_id)
)
SELECT track_id, term_id, term, display, weight,
    sqrt(sum(weight * weight) OVER (PARTITION BY track_id)) AS norm, artist, title
FROM weighted JOIN pruned_vocabulary USING (term_id) JOIN track_metadata USING (track_id)
QUALIFY norm > 0
