SELECT line_no, regexp_replace(line_text, '\r$', '') AS line,
    unnest(regexp_extract(line, '(?s)^(.+)<SEP>(.+)<SEP>(.+)<SEP>(.+)$',
        ['track_id', 'song_id', 'artist', 'title']))
FROM metadata_lines
