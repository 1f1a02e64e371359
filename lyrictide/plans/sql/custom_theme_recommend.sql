-- uses: custom_theme_matches term_uses build_index
WITH pools AS (
    SELECT {'word': theme_word, 'batch_id': batch_id} AS query, seq
    FROM custom_theme_matches SEMI JOIN term_uses USING (seq)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY theme_word)
), queries AS (${pooled_weights})
SELECT user_id, track_id, theme_word, query.batch_id,
    rank() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC)::INTEGER AS rank, score
FROM (${positive_cosines}) JOIN listeners ON theme_word = query.word
QUALIFY rank <= 10
