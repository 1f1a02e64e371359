SELECT line_no, regexp_replace(line_text, '\r$', '') AS line,
    regexp_extract(line, '(?s)^(.*?)<SEP>(.*)$', 1) AS term,
    regexp_extract(line, '(?s)^(.*?)<SEP>(.*)$', 2) AS display
FROM display_lines
