WITH tokens AS (SELECT regexp_replace(line_text, '\r$', '') AS token FROM stopword_lines)
SELECT DISTINCT stem AS term FROM (${porter2})
