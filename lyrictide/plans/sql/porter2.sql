-- The Porter2 stem of each row of a relation named tokens. r1 and r2 are where the regions start.
WITH marked AS MATERIALIZED (
    SELECT token, regexp_replace(regexp_replace(token, $$^'$$, ''), '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM tokens
), regions AS MATERIALIZED (
    SELECT token,
        coalesce(nullif(length(regexp_extract(
            w, '^(gener|commun|arsen|[^aeiouy]*[aeiouy]+[^aeiouy])')), 0), length(w)) AS r1,
        r1 + coalesce(nullif(length(regexp_extract(
            substr(w, r1 + 1), '^[^aeiouy]*[aeiouy]+[^aeiouy]')), 0), length(w)) AS r2,
        regexp_replace(w, $$('s'|'s|')\z$$, '') AS word
    FROM marked
), plurals AS MATERIALIZED (
    SELECT token, r1, r2, CASE
        WHEN word LIKE '%sses' THEN left(word, -2)
        WHEN regexp_matches(word, 'ie[ds]$') THEN left(word, if(length(word) > 4, -2, -1))
        WHEN regexp_matches(word, '(?s)[aeiouy].*[^us]s$') THEN left(word, -1)
        ELSE word END AS w
    FROM regions
), verbs AS MATERIALIZED (
    SELECT token, r1, r2, regexp_replace(CASE
        WHEN regexp_full_match(w, '(inn|out|cann|herr|earr)ing|(proc|exc|succ)eed') THEN w
        WHEN ending LIKE 'eed%' THEN if(length(base) >= r1, base || 'ee', w)
        WHEN ending = '' OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(base, -1)
        WHEN length(base) <= r1
            AND regexp_matches(base, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$')
            THEN base || 'e'
        ELSE base END, '(?s)(.[^aeiouy])[yY]$', '\1i') AS w
    FROM (
        SELECT *, regexp_extract(w, '(eedly|eed|edly|ed|ingly|ing)$') AS ending,
            left(w, length(w) - length(ending)) AS base
        FROM plurals
    )
), doubled AS MATERIALIZED (
    SELECT token, r1, r2, CASE
        WHEN ending = '' OR length(base) < r1 THEN w
        WHEN ending IN ('enci', 'anci', 'abli', 'bli') THEN left(w, -1) || 'e'
        WHEN ending = 'biliti' THEN base || 'ble'
        WHEN regexp_matches(ending, '^(iz|at|iv)') THEN base || left(ending, 2) || 'e'
        WHEN ending LIKE 'al%' THEN base || 'al'
        WHEN ending LIKE '%ness' THEN left(w, -4)
        WHEN ending = 'ogi' THEN if(base LIKE '%l', base || 'og', w)
        WHEN ending = 'li' THEN if(regexp_matches(base, '[cdeghkmnrt]$'), base, w)
        ELSE left(w, -2) END AS w
    FROM (
        SELECT *, regexp_extract(w, '(tional|enci|anci|abli|entli|izer|ization|ational|ation|ator|'
                || 'alism|aliti|alli|fulness|ousli|ousness|iveness|iviti|biliti|bli|ogi|fulli|'
                || 'lessli|li)$') AS ending,
            left(w, length(w) - length(ending)) AS base
        FROM verbs
    )
), derived AS MATERIALIZED (
    SELECT token, r1, r2, CASE
        WHEN length(base) < if(ending = 'ative', r2, r1) THEN w
        WHEN ending = 'tional' THEN base || 'tion'
        WHEN ending = 'ational' THEN base || 'ate'
        WHEN ending IN ('alize', 'icate', 'iciti', 'ical') THEN base || left(ending, 2)
        ELSE base END AS w
    FROM (
        SELECT *,
            regexp_extract(w, '(tional|ational|alize|icate|iciti|ical|ful|ness|ative)$') AS ending,
            left(w, length(w) - length(ending)) AS base
        FROM doubled
    )
), plain AS MATERIALIZED (
    SELECT token, r1, r2,
        if(length(base) >= r2 AND (ending <> 'ion' OR regexp_matches(base, '[st]$')), base, w) AS w
    FROM (
        SELECT *, regexp_extract(w, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|'
                || 'ous|ive|ize|ion)$') AS ending,
            left(w, length(w) - length(ending)) AS base
        FROM derived
    )
)
SELECT token, replace(CASE
    WHEN length(w) > r2 AND (w LIKE '%e' OR w LIKE '%ll') THEN left(w, -1)
    WHEN length(w) > r1 AND w LIKE '%e'
        AND NOT regexp_matches(w, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])e$')
        THEN left(w, -1)
    ELSE w END, 'Y', 'y') AS regular,
    CASE
    WHEN length(token) <= 2 THEN token
    WHEN token IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN token
    WHEN token = 'skies' THEN 'sky'
    WHEN token IN ('dying', 'lying', 'tying') THEN left(token, 1) || 'ie'
    WHEN token IN ('skis', 'idly', 'gently', 'singly') THEN left(token, -1)
    WHEN token IN ('ugly', 'early', 'only') THEN left(token, -1) || 'i'
    ELSE regular END AS stem
FROM plain
