-- uses: routed_requests route_themes
SELECT batch_id, theme, coalesce(requests, 0) AS n_requests, coalesce(users, 0) AS n_users,
    coalesce(messages, 0) AS n_messages
FROM (
    SELECT batch_id, theme, count(*) AS requests, count(DISTINCT user_id) AS users
    FROM routed_requests GROUP BY ALL
)
FULL JOIN (SELECT batch_id, theme, count(*) AS messages FROM route_themes GROUP BY ALL)
    USING (batch_id, theme)
