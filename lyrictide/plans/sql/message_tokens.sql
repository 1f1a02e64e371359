-- uses: decoded_records
SELECT seq, [
    lower(piece)
    FOR piece IN string_split(regexp_replace(
        regexp_replace(text, 'http[^\s\v]+', '', 'g'), '[^a-zA-Z''\-\s\v]', '', 'g'), ' ')
    IF piece <> ''
] AS tokens
FROM decoded_records
WHERE status = 'message'
