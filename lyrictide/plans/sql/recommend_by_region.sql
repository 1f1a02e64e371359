-- uses: term_uses build_index
WITH pools AS (
    SELECT seq, {
        'batch_id': batch_id,
        'west': (floor(point[1] / 10) * 10)::INTEGER,
        'south': (floor(point[2] / 10) * 10)::INTEGER
    } AS query
    FROM decoded_records WHERE in_area
), queries AS (${pooled_weights})
SELECT query.batch_id, query.west, query.south, track_id,
    rank() OVER (PARTITION BY query ORDER BY round(score, 9) DESC)::INTEGER AS rank, score
FROM (${positive_cosines})
QUALIFY rank <= 10
