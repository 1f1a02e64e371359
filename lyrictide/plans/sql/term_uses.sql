-- uses: token_uses pruned_vocabulary
SELECT seq, term_id, term, display FROM token_uses JOIN pruned_vocabulary ON stem = term
