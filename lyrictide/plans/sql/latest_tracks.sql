-- uses: track_lines
SELECT fields[1] AS track_id, indices, counts,
    fields[1] IN (SELECT regexp_replace(line_text, '\r$', '') FROM exclusion_lines) AS is_excluded
FROM track_lines
WHERE reason IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY fields[1])
