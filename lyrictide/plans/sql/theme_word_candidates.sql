-- uses: term_uses
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY term, batch_id) AS in_batch,
        (SELECT count(DISTINCT batch_id) FROM decoded_records WHERE status = 'message') AS n_active
    FROM (
        SELECT DISTINCT term, display, seq, batch_id, user_id
        FROM term_uses JOIN decoded_records USING (seq)
    )
)
SELECT term, display, count(DISTINCT batch_id) AS n_batches, count(*) AS n_messages,
    count(DISTINCT user_id) AS n_authors, if(n_batches = n_active, min(in_batch), 0) AS min_messages
FROM held
GROUP BY term, display, n_active
HAVING 2 * n_batches >= n_active
