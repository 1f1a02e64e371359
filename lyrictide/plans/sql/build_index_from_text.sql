-- uses: document_counts stop_stems
WITH kept AS (
    SELECT (row_number() OVER (ORDER BY source_term_id) - 1)::INTEGER AS term_id,
        source_term_id, term
    FROM build_vocabulary ANTI JOIN stop_stems USING (term)
), weighted AS (
    SELECT doc_id, term_id, term,
        (0.4 + 0.6 * (tf / max(tf) OVER (PARTITION BY doc_id)))
            * ln(count(DISTINCT doc_id) OVER () / count(*) OVER (PARTITION BY term_id)) AS weight
    FROM document_counts JOIN kept USING (source_term_id)
)
SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS norm
FROM weighted
QUALIFY norm > 0
