-- uses: stream_author_term_counts
WITH circle AS (
    SELECT user_id, user_id AS contact_id FROM listeners
    UNION
    SELECT user_id, contact_id FROM user_contacts SEMI JOIN listeners USING (user_id)
)
SELECT *, 0.4 + 0.6 * (tf / max(tf) OVER (PARTITION BY user_id)) AS weight
FROM (
    SELECT circle.user_id, term, sum(author.tf)::BIGINT AS tf,
        sum(if(author.user_id = circle.user_id, author.tf, 0))::BIGINT AS own_tf
    FROM circle JOIN stream_author_term_counts AS author ON author.user_id = contact_id
    GROUP BY ALL
)
