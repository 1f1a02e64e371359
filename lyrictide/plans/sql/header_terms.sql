SELECT generate_subscripts(terms, 1)::INTEGER AS source_term_id, unnest(terms) AS term
FROM (
    SELECT string_split(substr(regexp_replace(line_text, '\r$', ''), 2), ',') AS terms
    FROM catalog_lines WHERE starts_with(line_text, '%') ORDER BY line_no LIMIT 1
)
