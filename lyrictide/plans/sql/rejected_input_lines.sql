-- uses: header_terms track_lines display_fields metadata_fields
SELECT 'catalog' AS source, line_no, reason, line AS line_text
FROM track_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'display', line_no, 'bad_mapping', line
FROM display_fields WHERE line <> '' AND (term = '' OR display = '')
UNION ALL
SELECT 'metadata', line_no, 'incomplete', line
FROM metadata_fields WHERE line <> '' AND track_id = ''
