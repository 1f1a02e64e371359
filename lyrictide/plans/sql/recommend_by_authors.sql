-- uses: route_themes term_uses build_index
WITH voices AS (
    SELECT DISTINCT {'batch_id': batch_id, 'theme': theme} AS query, term, user_id,
        if(user_id IS NULL, seq, NULL)
    FROM route_themes JOIN term_uses USING (seq) JOIN feed_records USING (seq)
), queries AS (
    SELECT query, term, 0.4 + 0.6 * (count(*) / max(count(*)) OVER (PARTITION BY query)) AS weight
    FROM voices GROUP BY query, term
)
SELECT query.batch_id, query.theme, track_id,
    rank() OVER (PARTITION BY query ORDER BY round(score, 9) DESC)::INTEGER AS rank,
    artist, title, score
FROM (${positive_cosines}) JOIN track_metadata USING (track_id)
QUALIFY rank <= 10
