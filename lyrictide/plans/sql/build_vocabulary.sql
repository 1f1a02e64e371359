-- uses: document_terms
WITH forms AS (SELECT term, token, count(*) AS n FROM document_terms GROUP BY ALL)
SELECT row_number() OVER (ORDER BY occurrences DESC, term)::INTEGER AS source_term_id,
    term, display, occurrences, n_docs
FROM (
    SELECT term, count(*) AS occurrences, count(DISTINCT doc_id) AS n_docs
    FROM document_terms GROUP BY term
)
JOIN (SELECT term, first(token ORDER BY n DESC, token) AS display FROM forms GROUP BY term)
    USING (term)
QUALIFY source_term_id <= 5000
