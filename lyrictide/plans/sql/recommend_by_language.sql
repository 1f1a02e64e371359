-- uses: term_uses track_subgroups
WITH pools AS (
    SELECT {'batch_id': batch_id, 'lang': lang} AS query, seq
    FROM decoded_records WHERE lang <> 'unknown'
), queries AS (${pooled_weights})
SELECT query.batch_id, lang, track_id,
    rank() OVER (PARTITION BY query ORDER BY round(score, 9) DESC)::INTEGER AS rank, score
FROM (${positive_cosines}) JOIN track_subgroups USING (track_id)
WHERE query.lang = lang
QUALIFY rank <= 10
