WITH uses AS MATERIALIZED (
    SELECT doc_id, unnest(regexp_split_to_array(lower(regexp_replace(
        regexp_replace(text, 'http[^\s\v]+', '', 'g'), '[^a-zA-Z''\-\s\v]', '', 'g')), '[\s\v]')
    ) AS token
    FROM documents
), tokens AS (SELECT DISTINCT token FROM uses)
SELECT doc_id, token, stem AS term
FROM uses JOIN (${porter2}) USING (token)
WHERE stem <> ''
