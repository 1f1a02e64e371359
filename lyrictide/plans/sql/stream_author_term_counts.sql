-- uses: term_uses
SELECT user_id, term, count(*) AS tf, count(DISTINCT seq) AS n_messages,
    max(batch_id) AS last_batch_id
FROM decoded_records JOIN term_uses USING (seq)
WHERE user_id IS NOT NULL
GROUP BY ALL
