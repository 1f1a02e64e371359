-- uses: document_counts
SELECT concat('%', string_agg(term, ',' ORDER BY source_term_id)) AS line_text FROM build_vocabulary
UNION ALL
SELECT concat('T', doc_id, ',', doc_id, ',',
    string_agg(concat(source_term_id, ':', tf), ',' ORDER BY source_term_id))
FROM document_counts
GROUP BY doc_id
