-- uses: theme_term_weights
WITH shares AS (
    SELECT batch_id, theme, term, tf / sum(tf) OVER (PARTITION BY batch_id, theme) AS share
    FROM theme_term_weights
), previous AS (SELECT batch_id + 1 AS batch_id, theme, term, share AS old_share FROM shares),
grown AS (
    SELECT *, coalesce(old_share, 0) AS previous_share, round(share - previous_share, 9) AS growth
    FROM (FROM shares SEMI JOIN previous USING (batch_id, theme))
    LEFT JOIN previous USING (batch_id, theme, term)
)
SELECT batch_id, theme, term,
    rank() OVER (PARTITION BY batch_id, theme ORDER BY growth DESC)::INTEGER AS rank,
    display, share, previous_share
FROM grown JOIN pruned_vocabulary USING (term)
WHERE growth > 0
QUALIFY rank <= 10
