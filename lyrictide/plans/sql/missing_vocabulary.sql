-- uses: token_uses pruned_vocabulary
SELECT stem, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS rank,
    first(token ORDER BY n DESC, token) AS example, count(*) AS occurrences,
    count(DISTINCT seq) AS n_messages
FROM (SELECT *, count(*) OVER (PARTITION BY token) AS n FROM token_uses)
WHERE stem <> '' AND stem NOT IN (SELECT term FROM pruned_vocabulary UNION FROM stop_stems)
GROUP BY stem
QUALIFY rank <= 100
