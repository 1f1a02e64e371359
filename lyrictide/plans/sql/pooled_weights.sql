-- The term weights of a relation named pools, which puts each seq into a query.
SELECT query, term, 0.4 + 0.6 * (count(*) / max(count(*)) OVER (PARTITION BY query)) AS weight
FROM pools JOIN term_uses USING (seq)
GROUP BY query, term
