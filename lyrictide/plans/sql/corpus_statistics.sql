-- uses: archive_blocks
SELECT term_id, term, count(DISTINCT block_id) AS block_freq,
    (SELECT count(*) FROM archive_blocks WHERE complete) AS n_blocks
FROM pruned_vocabulary
LEFT JOIN (
    SELECT term_id, block_id
    FROM term_uses JOIN archive_lines USING (seq) JOIN archive_blocks USING (block_id)
    WHERE complete
) USING (term_id)
GROUP BY term_id, term
