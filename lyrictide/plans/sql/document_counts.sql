-- uses: build_vocabulary
SELECT doc_id, source_term_id, count(*) AS tf
FROM document_terms JOIN build_vocabulary USING (term)
GROUP BY ALL
