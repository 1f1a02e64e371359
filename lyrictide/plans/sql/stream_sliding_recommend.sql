-- uses: route_themes term_uses build_index
WITH pools AS (
    SELECT seq, {'start': (slice - unnest([0, 1, 2, 3])) * 60, 'theme': theme} AS query
    FROM route_themes
    JOIN (SELECT seq, floor(epoch(arrived_at) / 60)::BIGINT AS slice FROM feed_records) USING (seq)
), queries AS (${pooled_weights})
SELECT query.start AS window_start, query.theme, track_id,
    rank() OVER (PARTITION BY query ORDER BY round(score, 9) DESC)::INTEGER AS rank, score
FROM (${positive_cosines})
QUALIFY rank <= 10
