-- uses: catalog_counts
SELECT term_id, term, count(*) AS df, sum(tf)::BIGINT AS total_tf
FROM catalog_counts JOIN pruned_vocabulary USING (term_id)
GROUP BY ALL
