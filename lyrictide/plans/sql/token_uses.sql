-- uses: message_tokens
WITH uses AS MATERIALIZED (SELECT seq, unnest(tokens) AS token FROM message_tokens),
    tokens AS (SELECT DISTINCT token FROM uses)
SELECT seq, token, stem FROM uses JOIN (${porter2}) USING (token)
