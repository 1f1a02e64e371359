-- uses: metadata_fields
SELECT track_id, artist, title
FROM metadata_fields
WHERE track_id <> ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY track_id)
