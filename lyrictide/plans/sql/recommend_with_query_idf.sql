-- uses: theme_term_weights query_idf build_index
WITH queries AS (
    SELECT {'batch_id': batch_id, 'theme': theme} AS query, term,
        weight * if(n_blocks > 0, idf, 1) AS weight
    FROM theme_term_weights JOIN query_idf USING (term) JOIN corpus_statistics USING (term)
)
SELECT query.batch_id, query.theme, track_id,
    rank() OVER (PARTITION BY query ORDER BY round(score, 9) DESC)::INTEGER AS rank,
    artist, title, score
FROM (${positive_cosines}) JOIN track_metadata USING (track_id)
QUALIFY rank <= 10
