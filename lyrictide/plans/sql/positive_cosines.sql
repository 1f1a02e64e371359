-- The positive scores of a relation named queries, which has the columns query, term and weight.
SELECT query, track_id, sum(unit * weight / norm) AS score
FROM (
    SELECT query, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY query)) AS unit
    FROM queries
)
JOIN build_index USING (term)
GROUP BY query, track_id
HAVING score > 0
