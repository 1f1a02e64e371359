-- uses: corpus_statistics
SELECT term_id, term, ln(1 + n_blocks / (1 + block_freq)) AS idf FROM corpus_statistics
