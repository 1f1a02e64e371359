-- uses: theme_term_weights
SELECT batch_id, term, dense_rank() OVER (ORDER BY batch_id) - 1 AS n_earlier,
    rank() OVER (PARTITION BY term ORDER BY batch_id) - 1 AS batch_freq,
    ln(1 + n_earlier / (1 + batch_freq)) AS idf, weight * idf AS weight
FROM theme_term_weights
WHERE theme = 'all'
