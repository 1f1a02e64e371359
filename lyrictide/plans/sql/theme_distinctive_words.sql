-- uses: theme_term_weights
WITH shares AS (
    SELECT theme, term, sum(tf)::BIGINT AS total, total / sum(total) OVER (PARTITION BY theme) AS p
    FROM theme_term_weights GROUP BY theme, term
), scored AS (
    SELECT *, p / g AS lift, p * ln(lift) AS score
    FROM shares JOIN (SELECT term, p AS g FROM shares WHERE theme = 'all') USING (term)
    WHERE theme <> 'all'
)
SELECT theme, term, rank() OVER (PARTITION BY theme ORDER BY round(score, 9) DESC)::INTEGER AS rank,
    display, total AS tf, lift, score
FROM scored JOIN pruned_vocabulary USING (term)
WHERE round(score, 9) > 0
QUALIFY rank <= 10
