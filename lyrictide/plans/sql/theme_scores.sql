-- uses: theme_contributions
SELECT batch_id, theme, track_id, count(*)::INTEGER AS shared_terms, sum(contribution) AS score
FROM theme_contributions
GROUP BY ALL
