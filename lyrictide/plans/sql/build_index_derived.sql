-- uses: derive_exclusions
WITH counts AS (
    SELECT track_id, term_id, tf
    FROM track_pairs JOIN pruned_vocabulary USING (source_term_id)
    ANTI JOIN derive_exclusions USING (track_id)
), weighted AS (
    SELECT track_id, term_id,
        ln(count(DISTINCT track_id) OVER () / count(*) OVER (PARTITION BY term_id)) AS idf,
        (0.4 + 0.6 * (tf / max(tf) OVER (PARTITION BY track_id))) * idf AS weight
    FROM counts
)
SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY track_id)) AS norm
FROM weighted
QUALIFY norm > 0
