-- uses: route_themes token_uses pruned_vocabulary
WITH authors AS (
    SELECT batch_id, theme, sum(n)::BIGINT AS n_messages, count(user_id) AS n_authors,
        coalesce(max(n) FILTER (user_id IS NOT NULL), 0) / sum(n) AS top_author_share
    FROM (
        SELECT batch_id, theme, user_id, count(*) AS n
        FROM route_themes JOIN feed_records USING (seq) GROUP BY ALL
    )
    GROUP BY ALL
), words AS (
    SELECT batch_id, theme, count(token) AS n_tokens, count(term) AS n_hits,
        count(DISTINCT term) AS n_terms
    FROM route_themes LEFT JOIN token_uses USING (seq) LEFT JOIN pruned_vocabulary ON stem = term
    GROUP BY ALL
)
SELECT * FROM authors JOIN words USING (batch_id, theme)
