-- uses: route_themes term_uses
SELECT *, max(tf) OVER (PARTITION BY batch_id, theme) AS max_tf, 0.4 + 0.6 * (tf / max_tf) AS weight
FROM (
    SELECT batch_id, theme, term, count(*) AS tf
    FROM route_themes JOIN term_uses USING (seq) GROUP BY ALL
)
