-- uses: recommend_tracks recommend_with_query_idf
SELECT batch_id, theme, count(plain.rank) AS n_plain, count(weighted.rank) AS n_weighted,
    count(plain.rank + weighted.rank) AS n_shared,
    n_shared / (n_plain + n_weighted - n_shared) AS overlap,
    coalesce(bool_or(plain.rank = 1 AND weighted.rank = 1), false) AS same_leader
FROM recommend_tracks AS plain
FULL JOIN recommend_with_query_idf AS weighted USING (batch_id, theme, track_id)
GROUP BY batch_id, theme
