-- uses: header_terms display_fields stop_stems
SELECT (row_number() OVER (ORDER BY source_term_id) - 1)::INTEGER AS term_id,
    source_term_id, term, display
FROM header_terms
JOIN (
    SELECT term, arg_max(display, line_no) AS display
    FROM display_fields WHERE term <> '' AND display <> '' GROUP BY term
) USING (term)
ANTI JOIN stop_stems USING (term)
WHERE regexp_full_match(term, '[a-zA-Z''\-\s\v]+')
