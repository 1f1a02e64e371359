-- uses: header_terms
SELECT line_no, regexp_replace(line_text, '\r$', '') AS line,
    string_split(line, ',') AS fields,
    [try_cast(split_part(pair, ':', 1) AS INTEGER) FOR pair IN fields[3:]] AS indices,
    [try_cast(split_part(pair, ':', 2) AS BIGINT) FOR pair IN fields[3:]] AS counts,
    CASE
        WHEN len(fields) < 2 THEN 'too_few_fields'
        WHEN NOT list_bool_and([regexp_full_match(pair, '\d{1,9}:\d{1,9}') FOR pair IN fields[3:]])
            THEN 'bad_pair'
        WHEN list_min(indices) = 0 OR list_max(indices) > (SELECT count(*) FROM header_terms)
            THEN 'index_out_of_range'
        WHEN list_min(counts) = 0 THEN 'zero_count'
        WHEN list_unique(indices) < len(indices) THEN 'repeated_index'
    END AS reason
FROM catalog_lines
WHERE starts_with(line_text, 'T')
