-- uses: route_themes term_uses
SELECT window_id, theme, term,
    rank() OVER (PARTITION BY window_id, theme ORDER BY tf DESC)::INTEGER AS rank, display, tf,
    0.4 + 0.6 * (tf / max(tf) OVER (PARTITION BY window_id, theme)) AS weight
FROM (
    SELECT floor(created_us / 240000000)::BIGINT AS window_id, theme, term, display, count(*) AS tf
    FROM decoded_records JOIN route_themes USING (seq) JOIN term_uses USING (seq)
    WHERE abs(delay) <= 600
    GROUP BY ALL
)
QUALIFY rank <= 10
