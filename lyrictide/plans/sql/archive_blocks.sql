-- uses: archive_lines term_uses
SELECT block_id, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT seq) AS n_lines,
    n_lines = 10000 AS complete, count(DISTINCT seq) FILTER (text IS NOT NULL) AS n_messages,
    count(DISTINCT term) AS n_terms
FROM archive_lines LEFT JOIN term_uses USING (seq)
GROUP BY block_id
